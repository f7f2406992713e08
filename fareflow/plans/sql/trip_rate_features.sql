-- uses: loaded_trips cleaned_trips
SELECT trip_miles, trip_time, base_passenger_fare, fare_per_mile, fare_per_min
FROM cleaned_trips
