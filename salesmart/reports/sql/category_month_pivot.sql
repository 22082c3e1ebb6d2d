SELECT printf('%d-%02d', year, month) AS period,
       sum(if(category = 'Electronics', gross_revenue, 0))::DECIMAL(18, 2) AS electronics,
       sum(if(category = 'Clothing', gross_revenue, 0))::DECIMAL(18, 2) AS clothing,
       sum(if(category = 'Food & Bev', gross_revenue, 0))::DECIMAL(18, 2) AS food_bev,
       sum(if(category = 'Home & Garden', gross_revenue, 0))::DECIMAL(18, 2) AS home_garden,
       sum(if(category = 'Sports', gross_revenue, 0))::DECIMAL(18, 2) AS sports,
       (sum(gross_revenue) - electronics - clothing - food_bev - home_garden - sports)
           ::DECIMAL(18, 2) AS other
FROM gold_revenue_by_category_month
GROUP BY year, month
