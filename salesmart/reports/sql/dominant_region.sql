SELECT region, count(*) AS top_stores
FROM store_leaderboard
WHERE position <= 15 AND region IS NOT NULL
GROUP BY region
ORDER BY top_stores DESC, region
LIMIT 1
