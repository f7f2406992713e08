-- uses: loaded_trips cleaned_trips labelled_trips demand_scores
SELECT t.is_surge, s.high_demand, COUNT(*) AS trips
FROM labelled_trips t
LEFT JOIN scored_buckets s ON s.PULocationID = t.PULocationID AND s.time_bucket = t.time_bucket
GROUP BY 1, 2
