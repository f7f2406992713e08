bucket_counts AS (
    SELECT PULocationID, time_bucket,
           CAST(hour(make_timestamp(time_bucket * 900 * 1000000)) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(make_timestamp(time_bucket * 900 * 1000000)) + 1 AS INTEGER) AS day_of_week,
           COUNT(*) AS trips_in_window
    FROM cleaned_trips
    GROUP BY PULocationID, time_bucket
),
demand_base AS (
    SELECT PULocationID, hour_of_day, day_of_week,
           COUNT(*) AS buckets,
           AVG(trips_in_window) AS avg_demand,
           STDDEV_SAMP(trips_in_window) AS std_demand
    FROM bucket_counts
    GROUP BY ALL
),
scored_buckets AS (
    SELECT c.*, b.avg_demand, b.std_demand,
           (c.trips_in_window - b.avg_demand) / NULLIF(b.std_demand, 0) AS demand_zscore,
           CAST((c.trips_in_window - b.avg_demand) / NULLIF(b.std_demand, 0) >= 1.5 AS INTEGER)
               AS high_demand
    FROM bucket_counts c
    LEFT JOIN demand_base b
      ON c.PULocationID = b.PULocationID AND c.hour_of_day = b.hour_of_day
     AND c.day_of_week = b.day_of_week
)
