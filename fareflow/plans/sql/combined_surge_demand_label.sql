-- uses: loaded_trips cleaned_trips labelled_trips demand_scores
SELECT t.request_datetime, t.PULocationID, t.is_surge, s.high_demand,
       CAST((t.surge_multiplier >= 1.25) AND (s.high_demand = 1) AS INTEGER) AS surge_and_demand
FROM labelled_trips t
LEFT JOIN scored_buckets s ON s.PULocationID = t.PULocationID AND s.time_bucket = t.time_bucket
