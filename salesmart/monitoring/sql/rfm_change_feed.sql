WITH gone AS (
    SELECT * FROM gold_customer_rfm_before_20250108 EXCEPT SELECT * FROM gold_customer_rfm
), come AS (
    SELECT * FROM gold_customer_rfm EXCEPT SELECT * FROM gold_customer_rfm_before_20250108
)
SELECT 'insert' AS change_type, * FROM come ANTI JOIN gone USING (customer_id)
UNION ALL
SELECT 'delete', * FROM gone ANTI JOIN come USING (customer_id)
UNION ALL
SELECT 'update_preimage', * FROM gone SEMI JOIN come USING (customer_id)
UNION ALL
SELECT 'update_postimage', * FROM come SEMI JOIN gone USING (customer_id)
