WITH offered (dimension, value) AS (
    SELECT 'category', category FROM gold_product_performance
    UNION
    SELECT 'region', region FROM gold_store_kpis
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY value NULLS LAST)::INT AS position,
       value
FROM offered
