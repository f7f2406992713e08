-- uses: loaded_trips zone_lookup
, rated AS (
    SELECT PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
           base_passenger_fare / NULLIF(trip_miles, 0) AS fare_per_mile
    FROM loaded_trips
    WHERE trip_miles > 0 AND base_passenger_fare > 0 AND trip_miles < 100
)
SELECT r.PULocationID, r.pickup_hour, COUNT(*) AS trips, AVG(r.fare_per_mile) AS avg_fare_per_mile,
       z.Zone AS zone, z.Borough AS borough
FROM rated r LEFT JOIN zone_lookup z ON z.location_id = r.PULocationID
WHERE r.fare_per_mile > 0 AND r.fare_per_mile <= 50
GROUP BY r.PULocationID, r.pickup_hour, z.Zone, z.Borough
