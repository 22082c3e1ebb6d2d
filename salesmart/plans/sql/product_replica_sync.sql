WITH unchanged AS (
    SELECT * FROM gold_product_performance
    INTERSECT
    SELECT * FROM gold_product_performance_before_20241001
)
SELECT *, if(product_id IN (SELECT product_id FROM unchanged), 1, 2) AS synced_in
FROM gold_product_performance
