-- uses: loaded_trips
SELECT CAST(dayofweek(request_datetime) + 1 AS INTEGER) AS day_of_week, COUNT(*) AS trip_count
FROM loaded_trips GROUP BY 1 ORDER BY 1
