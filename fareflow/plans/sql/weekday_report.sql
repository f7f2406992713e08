-- uses: loaded_trips
SELECT CAST(isodow(request_datetime) AS INTEGER) AS day_order,
       dayname(request_datetime) AS day_name, COUNT(*) AS trip_count
FROM loaded_trips
WHERE request_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
