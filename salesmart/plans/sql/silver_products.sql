SELECT product_id, name, category, brand, cost, price,
       (100 * (price - cost) / price)::DECIMAL(38, 8)::DECIMAL(5, 2) AS margin_pct,
       source_seq
FROM bronze_products
WHERE product_id IS NOT NULL AND cost > 0 AND price > cost
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_seq DESC) = 1
