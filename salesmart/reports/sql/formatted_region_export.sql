SELECT position, region, store_count,
       format('${:,}', round_even(revenue, 0)::BIGINT) AS revenue,
       format('${:,.2f}', avg_basket) AS avg_basket,
       format('{:,}', order_count) AS order_count,
       format('{:,}', customer_count) AS customer_count
FROM region_summary
