SELECT store_id, name, city, state, region, opened_date, source_seq
FROM bronze_stores
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY source_seq DESC) = 1
