SELECT is_surge, COUNT(*) AS n,
       SUM(COUNT(*)) OVER () / (2.0 * COUNT(*)) AS weight
FROM surge_features
GROUP BY is_surge
