WITH viewers AS (
    SELECT user_name, user_name = 'login001' AS sees_all,
           user_name IN (SELECT user_name FROM group_members
                         WHERE group_name IN ('admins', 'analysts')) AS is_cleared
    FROM (SELECT unnest(['login001', 'login002']) AS user_name)
), shops AS (
    SELECT * FROM gold_store_kpis JOIN viewers ON sees_all OR region IN ('Coast', 'Lakes')
), panels (user_name, panel, item, position, label, email, amount, order_count) AS (
    SELECT user_name, 'months', printf('%04d-%02d', year, month),
           row_number() OVER (PARTITION BY user_name ORDER BY year, month),
           NULL, NULL, sum(gross_revenue), sum(num_orders)
    FROM gold_revenue_by_category_month
    JOIN viewers ON sees_all OR category IN ('Electronics', 'Home & Garden')
    GROUP BY user_name, year, month
    UNION ALL
    SELECT user_name, 'regions', region,
           row_number() OVER (PARTITION BY user_name ORDER BY sum(total_revenue) DESC, region),
           NULL, NULL, sum(total_revenue), sum(total_orders)
    FROM shops
    WHERE region IS NOT NULL
    GROUP BY user_name, region
    UNION ALL
    SELECT user_name, 'stores', store_id::VARCHAR,
           row_number() OVER (PARTITION BY user_name ORDER BY total_revenue DESC, store_id),
           store_name, NULL, total_revenue, total_orders
    FROM shops
    UNION ALL
    SELECT user_name, 'products', product_id::VARCHAR,
           row_number() OVER (PARTITION BY user_name ORDER BY gross_revenue DESC, product_id),
           product_name, NULL, gross_revenue, num_orders
    FROM gold_product_performance
    JOIN viewers ON sees_all OR category IN ('Electronics', 'Home & Garden')
    UNION ALL
    SELECT user_name, 'customers', customer_id::VARCHAR,
           row_number() OVER (
               PARTITION BY user_name ORDER BY rfm_score DESC, monetary DESC, customer_id
           ) AS place,
           if(is_cleared, full_name, '****'), if(is_cleared, email, '****'), monetary, frequency
    FROM gold_customer_rfm
    JOIN viewers ON sees_all OR rfm_segment = 'At Risk'
    QUALIFY place <= 200
)
SELECT * REPLACE (amount::DECIMAL(18, 2) AS amount, order_count::BIGINT AS order_count) FROM panels
