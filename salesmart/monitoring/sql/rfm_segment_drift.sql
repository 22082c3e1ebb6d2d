WITH snapshots AS (
    SELECT rfm_segment, false AS is_current FROM gold_customer_rfm_before_20241001
    UNION ALL
    SELECT rfm_segment, true FROM gold_customer_rfm
), shares AS (
    SELECT rfm_segment,
           count(*) FILTER (NOT is_current) AS baseline_customers,
           count(*) FILTER (is_current) AS current_customers,
           baseline_customers / nullif(sum(baseline_customers) OVER (), 0) AS p,
           current_customers / nullif(sum(current_customers) OVER (), 0) AS q
    FROM snapshots
    GROUP BY rfm_segment
)
SELECT rfm_segment, baseline_customers, current_customers,
       p AS baseline_share,
       q AS current_share,
       q - p AS share_change,
       sum(abs(q - p)) OVER () / 2 AS total_variation,
       sum(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q))))
           OVER () / 2 AS js_divergence,
       total_variation > 0.05 AS drifted
FROM shares
