SELECT * FROM gold_store_kpis
