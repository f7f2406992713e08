-- uses: loaded_trips cleaned_trips demand_scores
, high_buckets AS (
    SELECT PULocationID, time_bucket, trips_in_window, demand_zscore,
           time_bucket - ROW_NUMBER() OVER (PARTITION BY PULocationID ORDER BY time_bucket) AS run
    FROM scored_buckets
    WHERE high_demand = 1
)
SELECT PULocationID,
       make_timestamp(MIN(time_bucket) * 900 * 1000000) AS episode_start,
       make_timestamp((MAX(time_bucket) + 1) * 900 * 1000000) AS episode_end,
       CAST(COUNT(*) AS INTEGER) AS buckets,
       CAST(SUM(trips_in_window) AS BIGINT) AS trips,
       MAX(demand_zscore) AS peak_zscore
FROM high_buckets
GROUP BY PULocationID, run
