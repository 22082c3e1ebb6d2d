WITH boxed AS (
    -- In tenths of a percent, every quartile and fence is exact as a double.
    SELECT category, margin_pct_actual AS margin, (10 * margin)::DOUBLE AS tenths,
           quantile_cont(tenths, [0.25, 0.5, 0.75]) OVER (PARTITION BY category) AS q
    FROM product_margins
    WHERE gross_revenue > 0
), fenced AS (
    SELECT *, tenths BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM boxed
)
SELECT category,
       count(*) AS product_count,
       q[1] / 10 AS q1,
       q[2] / 10 AS median,
       q[3] / 10 AS q3,
       min(margin) FILTER (inside) AS whisker_low,
       max(margin) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY category, q
