SELECT r::INT AS r_score, f::INT AS f_score, m::INT AS m_score,
       CASE
           WHEN least(r, f) > 3 THEN 'Champions'
           WHEN least(r, f) > 2 THEN 'Loyal'
           WHEN r > 3 THEN 'Recent'
           WHEN f > 3 THEN 'Frequent'
           WHEN m > 3 THEN 'Big Spenders'
           WHEN r < 3 AND f < 3 THEN 'At Risk'
           ELSE 'Needs Attention'
       END AS rfm_segment
FROM (SELECT n // 25 + 1 AS r, n // 5 % 5 + 1 AS f, n % 5 + 1 AS m FROM range(125) AS triples(n))
