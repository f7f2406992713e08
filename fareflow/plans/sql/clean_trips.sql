-- uses: loaded_trips cleaned_trips
SELECT hvfhs_license_num, request_datetime, pickup_datetime, dropoff_datetime, PULocationID,
       DOLocationID, trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax,
       congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag,
       shared_match_flag
FROM cleaned_trips
