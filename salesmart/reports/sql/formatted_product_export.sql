SELECT product_id, product_name, category, brand,
       format('${:,.2f}', list_price) AS list_price,
       format('${:,.2f}', cost) AS cost,
       format('{:,}', units_sold) AS units_sold,
       format('${:,}', round_even(gross_revenue, 0)::BIGINT) AS gross_revenue,
       if(gross_profit < 0, '$-', '$') || format('{:,}', round_even(abs(gross_profit), 0)::BIGINT)
           AS gross_profit,
       margin_pct_actual || '%' AS margin_pct_actual,
       avg_discount_pct || '%' AS avg_discount_pct
FROM product_margins
