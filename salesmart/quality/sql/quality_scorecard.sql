SELECT entity AS item, bronze_rows, silver_rows AS observed,
       (100 * silver_rows / greatest(bronze_rows, 1))::DECIMAL(38, 8)::DECIMAL(18, 1) AS pass_pct,
       10 * silver_rows >= 9 * greatest(bronze_rows, 1) AS ok
FROM entity_row_counts
UNION ALL
SELECT 'negative_margin_products', NULL, count(*), NULL, count(*) = 0
FROM gold_product_performance WHERE gross_profit <= 0
UNION ALL
SELECT 'null_rfm_segments', NULL, count(*), NULL, count(*) = 0
FROM gold_customer_rfm WHERE rfm_segment IS NULL
