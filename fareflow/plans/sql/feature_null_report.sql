WITH flags AS (
    SELECT (PULocationID IS NULL OR isnan(CAST(PULocationID AS DOUBLE))) AS b0,
           (DOLocationID IS NULL OR isnan(CAST(DOLocationID AS DOUBLE))) AS b1,
           (PU_borough_index IS NULL OR isnan(CAST(PU_borough_index AS DOUBLE))) AS b2,
           (DO_borough_index IS NULL OR isnan(CAST(DO_borough_index AS DOUBLE))) AS b3,
           (license_index IS NULL OR isnan(CAST(license_index AS DOUBLE))) AS b4,
           (trip_time IS NULL OR isnan(CAST(trip_time AS DOUBLE))) AS b5,
           (has_toll IS NULL OR isnan(CAST(has_toll AS DOUBLE))) AS b6,
           (has_airport_fee IS NULL OR isnan(CAST(has_airport_fee AS DOUBLE))) AS b7,
           (has_congestion_surcharge IS NULL OR isnan(CAST(has_congestion_surcharge AS DOUBLE))) AS b8,
           (hour_of_day IS NULL OR isnan(CAST(hour_of_day AS DOUBLE))) AS b9,
           (day_of_week IS NULL OR isnan(CAST(day_of_week AS DOUBLE))) AS b10,
           (month IS NULL OR isnan(CAST(month AS DOUBLE))) AS b11,
           (is_weekend IS NULL OR isnan(CAST(is_weekend AS DOUBLE))) AS b12,
           (wait_time_secs IS NULL OR isnan(CAST(wait_time_secs AS DOUBLE))) AS b13,
           (demand_zscore IS NULL OR isnan(CAST(demand_zscore AS DOUBLE))) AS b14,
           (high_demand IS NULL OR isnan(CAST(high_demand AS DOUBLE))) AS b15
    FROM surge_features
)
SELECT 'PULocationID' AS feature, COUNT(*) FILTER (WHERE b0) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'DOLocationID' AS feature, COUNT(*) FILTER (WHERE b1) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'PU_borough_index' AS feature, COUNT(*) FILTER (WHERE b2) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'DO_borough_index' AS feature, COUNT(*) FILTER (WHERE b3) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'license_index' AS feature, COUNT(*) FILTER (WHERE b4) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'trip_time' AS feature, COUNT(*) FILTER (WHERE b5) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'has_toll' AS feature, COUNT(*) FILTER (WHERE b6) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'has_airport_fee' AS feature, COUNT(*) FILTER (WHERE b7) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'has_congestion_surcharge' AS feature, COUNT(*) FILTER (WHERE b8) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'hour_of_day' AS feature, COUNT(*) FILTER (WHERE b9) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'day_of_week' AS feature, COUNT(*) FILTER (WHERE b10) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'month' AS feature, COUNT(*) FILTER (WHERE b11) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'is_weekend' AS feature, COUNT(*) FILTER (WHERE b12) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'wait_time_secs' AS feature, COUNT(*) FILTER (WHERE b13) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'demand_zscore' AS feature, COUNT(*) FILTER (WHERE b14) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
UNION ALL SELECT 'high_demand' AS feature, COUNT(*) FILTER (WHERE b15) AS invalid_rows, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE NOT (b0 OR b1 OR b2 OR b3 OR b4 OR b5 OR b6 OR b7 OR b8 OR b9 OR b10 OR b11 OR b12 OR b13 OR b14 OR b15)) AS rows_kept FROM flags
