-- uses: loaded_trips cleaned_trips
, counts AS (
    SELECT PULocationID, time_bucket,
           CAST(hour(make_timestamp(time_bucket * 900 * 1000000)) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(make_timestamp(time_bucket * 900 * 1000000)) + 1 AS INTEGER)
               AS day_of_week,
           COUNT(*) AS trips_in_window
    FROM cleaned_trips
    WHERE source_table = 'hv_trips'
    GROUP BY PULocationID, time_bucket
),
base AS (
    SELECT PULocationID, hour_of_day, day_of_week, AVG(trips_in_window) AS avg_demand,
           STDDEV_SAMP(trips_in_window) AS std_demand
    FROM counts GROUP BY ALL
)
SELECT c.PULocationID, c.time_bucket, c.trips_in_window, b.avg_demand, b.std_demand,
       (c.trips_in_window - b.avg_demand) / NULLIF(b.std_demand, 0) AS demand_zscore
FROM counts c
JOIN base b ON b.PULocationID = c.PULocationID AND b.hour_of_day = c.hour_of_day
           AND b.day_of_week = c.day_of_week
WHERE (c.trips_in_window - b.avg_demand) / NULLIF(b.std_demand, 0) >= 1.5
