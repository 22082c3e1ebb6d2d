WITH buyers AS (
    SELECT customer_id, count(*) AS completed_orders
    FROM silver_orders
    WHERE status = 'completed'
    GROUP BY customer_id
)
SELECT customer_id, completed_orders,
       CASE
           WHEN customer_id IS NULL THEN 'null_customer'
           WHEN customer_id IN (SELECT customer_id FROM silver_customers) THEN 'no_valid_lines'
           WHEN customer_id IN (SELECT customer_id FROM bronze_customers) THEN 'rejected_customer'
           ELSE 'unknown_customer'
       END AS reason
FROM buyers
ANTI JOIN gold_customer_rfm USING (customer_id)
