-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hvfhs_license_num, PULocationID, hour_of_day, day_of_week, trips, median_fare_per_mile
FROM fare_baseline
