SELECT selection,
       row_number() OVER (
           PARTITION BY selection ORDER BY rfm_score DESC, monetary DESC, customer_id
       )::INT AS position,
       customer_id, full_name, email, rfm_segment, rfm_score,
       recency_days, frequency, monetary, r_score, f_score, m_score
FROM (SELECT unnest(['All', rfm_segment]) AS selection, * FROM gold_customer_rfm)
QUALIFY position <= 200
