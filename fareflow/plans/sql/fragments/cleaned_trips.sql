cleaned_trips AS (
    SELECT *,
           base_passenger_fare / NULLIF(trip_miles, 0) AS fare_per_mile,
           base_passenger_fare / NULLIF(CAST(trip_time AS DOUBLE) / 60, 0) AS fare_per_min,
           CAST(hour(request_datetime) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(request_datetime) + 1 AS INTEGER) AS day_of_week,
           CAST(month(request_datetime) AS INTEGER) AS month,
           CAST(floor(epoch(pickup_datetime)) AS BIGINT)
               - CAST(floor(epoch(request_datetime)) AS BIGINT) AS raw_wait,
           CAST(floor(floor(epoch(request_datetime)) / 900) AS BIGINT) AS time_bucket
    FROM loaded_trips
    WHERE trip_miles > 0.5 AND trip_miles <= 30
      AND trip_time >= 180 AND trip_time <= 4500
      AND base_passenger_fare > 3 AND base_passenger_fare <= 110
      AND driver_pay > 0 AND driver_pay <= 80
      AND tips <= 20
      AND shared_match_flag <> 'Y'
      AND base_passenger_fare / NULLIF(trip_miles, 0) >= 2
      AND base_passenger_fare / NULLIF(trip_miles, 0) <= 25
)
