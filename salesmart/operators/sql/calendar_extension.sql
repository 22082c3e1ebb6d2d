WITH span AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
    FROM silver_orders
)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id,
       date,
       year(date) AS year,
       quarter(date) AS quarter,
       month(date) AS month,
       monthname(date) AS month_name,
       week(date) AS week_of_year,
       isodow(date) - 1 AS day_of_week,
       dayname(date) AS day_name,
       isodow(date) > 5 AS is_weekend
FROM span
ANTI JOIN bronze_dates USING (date)
