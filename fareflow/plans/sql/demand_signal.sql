-- uses: loaded_trips cleaned_trips demand_scores
SELECT PULocationID, time_bucket, trips_in_window, avg_demand, std_demand, demand_zscore,
       high_demand
FROM scored_buckets
