-- uses: loaded_trips
SELECT pickup_datetime, COUNT(*) AS trip_count
FROM loaded_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_datetime
HAVING COUNT(*) > 1
ORDER BY trip_count DESC, pickup_datetime
