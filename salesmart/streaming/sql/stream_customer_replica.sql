WITH deciding AS (
    SELECT *
    FROM customer_change_feed
    WHERE change_type IN ('update_postimage', 'insert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY commit_version DESC,
                 list_position(['update_postimage', 'insert', 'delete'], change_type)) = 1
)
SELECT * EXCLUDE (change_type, committed_at) FROM deciding WHERE change_type != 'delete'
UNION ALL
SELECT * EXCLUDE (source_seq), NULL FROM silver_customers ANTI JOIN deciding USING (customer_id)
