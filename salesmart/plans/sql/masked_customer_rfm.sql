WITH views AS (
    SELECT unnest(['login001', 'login002']) AS user_name, * FROM gold_customer_rfm
), cleared AS (
    SELECT DISTINCT user_name, true AS may_see
    FROM group_members
    WHERE group_name IN ('admins', 'analysts')
)
SELECT views.* REPLACE (
    if(may_see, full_name, '****') AS full_name,
    if(may_see, email, '****') AS email
)
FROM views
LEFT JOIN cleared USING (user_name)
