SELECT f.is_surge, w.class_weight
FROM surge_features f
JOIN (SELECT is_surge, SUM(COUNT(*)) OVER () / (2.0 * COUNT(*)) AS class_weight
      FROM surge_features GROUP BY is_surge) w ON w.is_surge = f.is_surge
