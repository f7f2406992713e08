-- uses: loaded_trips cleaned_trips labelled_trips
, cells AS (
    SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour_of_day
    FROM range(1, 8) AS days(d), range(0, 24) AS hours(h)
), counts AS (
    SELECT day_of_week, hour_of_day, COUNT(*) AS labelled_trips,
           COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
           AVG(surge_multiplier) AS mean_multiplier
    FROM labelled_trips
    WHERE is_surge IS NOT NULL
    GROUP BY 1, 2
)
SELECT COALESCE(c.day_of_week, n.day_of_week) AS day_of_week,
       CASE COALESCE(c.day_of_week, n.day_of_week)
           WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
           WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday'
           WHEN 7 THEN 'Saturday' END AS day_name,
       COALESCE(c.hour_of_day, n.hour_of_day) AS hour_of_day,
       COALESCE(n.labelled_trips, 0) AS labelled_trips,
       COALESCE(n.surge_trips, 0) AS surge_trips,
       n.surge_trips / NULLIF(n.labelled_trips, 0) AS surge_share,
       n.mean_multiplier
FROM cells c
FULL OUTER JOIN counts n ON c.day_of_week = n.day_of_week AND c.hour_of_day = n.hour_of_day
ORDER BY 1, 3
