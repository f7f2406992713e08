-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hvfhs_license_num, PULocationID, request_datetime, hour_of_day, day_of_week,
       fare_per_mile, median_fare_per_mile, surge_multiplier, is_surge
FROM labelled_trips
