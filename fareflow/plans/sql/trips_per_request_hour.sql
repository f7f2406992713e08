-- uses: loaded_trips
SELECT CAST(hour(request_datetime) AS INTEGER) AS request_hour, COUNT(*) AS trip_count
FROM loaded_trips GROUP BY 1 ORDER BY 1
