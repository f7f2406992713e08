-- uses: loaded_trips cleaned_trips demand_scores
SELECT PULocationID, time_bucket, trips_in_window, demand_zscore,
       CASE WHEN demand_zscore >= 1.5 - 1e-9 THEN 'high'
            WHEN demand_zscore IS NOT NULL AND trips_in_window < avg_demand THEN 'low'
            WHEN demand_zscore IS NOT NULL THEN 'medium' END AS demand_tier,
       CASE WHEN demand_zscore >= 1.5 - 1e-9 THEN 2
            WHEN demand_zscore IS NOT NULL AND trips_in_window < avg_demand THEN 0
            WHEN demand_zscore IS NOT NULL THEN 1 END AS tier_index
FROM scored_buckets
