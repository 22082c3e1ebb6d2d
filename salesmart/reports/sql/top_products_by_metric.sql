WITH measured AS (
    SELECT product_id, product_name, category, brand, gross_revenue,
           unnest(['gross_revenue', 'gross_profit', 'units_sold', 'margin_pct_actual',
                   'avg_discount_pct']) AS metric,
           unnest([gross_revenue, gross_profit, units_sold, margin_pct_actual,
                   avg_discount_pct])::DECIMAL(18, 2) AS metric_value
    FROM product_margins
)
SELECT metric,
       row_number() OVER (
           PARTITION BY metric ORDER BY metric_value DESC, gross_revenue DESC, product_id
       )::INT AS position,
       product_id, product_name, category, brand, metric_value, gross_revenue
FROM measured
WHERE metric_value IS NOT NULL
QUALIFY position <= 25
