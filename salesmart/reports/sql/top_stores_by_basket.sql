SELECT store_id, store_name, region, total_orders, total_revenue, avg_basket_size,
       row_number() OVER (ORDER BY avg_basket_size DESC, store_id)::INT AS position
FROM gold_store_kpis
QUALIFY position <= 10
