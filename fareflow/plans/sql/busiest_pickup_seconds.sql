-- uses: loaded_trips
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, pickup_datetime) AS INTEGER) AS rank,
       pickup_datetime, trip_count
FROM (SELECT pickup_datetime, COUNT(*) AS trip_count
      FROM loaded_trips WHERE pickup_datetime IS NOT NULL
      GROUP BY pickup_datetime)
QUALIFY rank <= 5
