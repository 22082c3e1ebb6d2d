WITH measured (table_name, check_name, observed) AS (
    SELECT 'silver_customers', 'non_empty', count(*) FROM silver_customers
    UNION ALL
    SELECT 'silver_customers', 'pass_rate',
           count(*) / (SELECT nullif(count(*), 0) FROM bronze_customers)
    FROM silver_customers
    UNION ALL
    SELECT 'silver_customers', 'id_not_null', count(*) - count(customer_id) FROM silver_customers
    UNION ALL
    SELECT 'silver_customers', 'email_has_at', count(*)
    FROM silver_customers WHERE contains(email, '@') IS NOT TRUE
    UNION ALL
    SELECT 'silver_customers', 'age_in_range', count(*)
    FROM silver_customers WHERE (age BETWEEN 18 AND 100) IS NOT TRUE
    UNION ALL
    SELECT 'silver_products', 'price_above_cost', count(*)
    FROM silver_products WHERE (price > cost) IS NOT TRUE
    UNION ALL
    SELECT 'silver_orders', 'status_valid', count(*)
    FROM silver_orders WHERE (status IN ('completed', 'returned', 'cancelled')) IS NOT TRUE
    UNION ALL
    SELECT 'silver_order_items', 'line_total_correct', count(*)
    FROM silver_order_items
    WHERE (abs(line_total - unit_price * quantity * (1 - discount)) <= 0.01) IS NOT TRUE
    UNION ALL
    SELECT 'silver_order_items', 'price_in_band', count(*) FROM price_band_violations
)
SELECT table_name, check_name, observed::DOUBLE AS observed,
       if(check_name = 'pass_rate', 0.95, 0)::DOUBLE AS threshold,
       CASE check_name
           WHEN 'non_empty' THEN observed > 0
           WHEN 'pass_rate' THEN observed >= 0.95
           ELSE observed = 0
       END IS TRUE AS passed
FROM measured
