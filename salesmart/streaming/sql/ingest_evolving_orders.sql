WITH members AS (
    SELECT *, list_filter(
        json_keys(object),
        lambda name: name NOT IN
            ('order_id', 'customer_id', 'store_id', 'order_date', 'status', 'channel')
            AND (object ->> ('/' || name)) IS NOT NULL
    ) AS names
    FROM landed_orders
), listed AS (
    SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS field_name FROM members
)
SELECT order_id, customer_id, store_id, order_date, status, channel, file_name, corrupt_line,
       field_name, object ->> ('/' || field_name) AS field_value
FROM listed
