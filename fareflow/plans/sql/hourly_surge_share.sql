-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hour_of_day, COUNT(is_surge) AS labelled,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge IS NULL) AS unlabelled,
       COUNT(*) FILTER (WHERE is_surge = 1) / NULLIF(COUNT(is_surge), 0) AS surge_share
FROM labelled_trips
GROUP BY hour_of_day
ORDER BY hour_of_day
