-- uses: loaded_trips cleaned_trips demand_scores
SELECT PULocationID, time_bucket, hour_of_day, day_of_week, trips_in_window FROM bucket_counts
