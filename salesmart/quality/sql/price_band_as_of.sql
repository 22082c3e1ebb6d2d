WITH priced AS (
    SELECT order_item_id, line.product_id, order_date, unit_price,
           arg_max(price, source_seq) AS list_price
    FROM completed_lines AS line
    LEFT JOIN bronze_products AS listed
        ON listed.product_id = line.product_id AND cost > 0 AND price > cost
       AND ingested_at::DATE <= order_date
    WHERE line.product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE
              WHEN list_price IS NULL THEN 'no_price'
              WHEN unit_price < 0.949 * list_price THEN 'below'
              WHEN unit_price > 1.001 * list_price THEN 'above'
          END AS finding
FROM priced
WHERE finding IS NOT NULL
