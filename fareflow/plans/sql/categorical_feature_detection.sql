WITH valid AS (
    SELECT * FROM surge_features
    WHERE NOT (PULocationID IS NULL OR isnan(CAST(PULocationID AS DOUBLE))) AND NOT (DOLocationID IS NULL OR isnan(CAST(DOLocationID AS DOUBLE))) AND NOT (PU_borough_index IS NULL OR isnan(CAST(PU_borough_index AS DOUBLE))) AND NOT (DO_borough_index IS NULL OR isnan(CAST(DO_borough_index AS DOUBLE))) AND NOT (license_index IS NULL OR isnan(CAST(license_index AS DOUBLE))) AND NOT (trip_time IS NULL OR isnan(CAST(trip_time AS DOUBLE))) AND NOT (has_toll IS NULL OR isnan(CAST(has_toll AS DOUBLE))) AND NOT (has_airport_fee IS NULL OR isnan(CAST(has_airport_fee AS DOUBLE))) AND NOT (has_congestion_surcharge IS NULL OR isnan(CAST(has_congestion_surcharge AS DOUBLE))) AND NOT (hour_of_day IS NULL OR isnan(CAST(hour_of_day AS DOUBLE))) AND NOT (day_of_week IS NULL OR isnan(CAST(day_of_week AS DOUBLE))) AND NOT (month IS NULL OR isnan(CAST(month AS DOUBLE))) AND NOT (is_weekend IS NULL OR isnan(CAST(is_weekend AS DOUBLE))) AND NOT (wait_time_secs IS NULL OR isnan(CAST(wait_time_secs AS DOUBLE))) AND NOT (demand_zscore IS NULL OR isnan(CAST(demand_zscore AS DOUBLE))) AND NOT (high_demand IS NULL OR isnan(CAST(high_demand AS DOUBLE)))
),
counts AS (
SELECT 'PULocationID' AS feature, COUNT(DISTINCT CAST(PULocationID AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'DOLocationID' AS feature, COUNT(DISTINCT CAST(DOLocationID AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'PU_borough_index' AS feature, COUNT(DISTINCT CAST(PU_borough_index AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'DO_borough_index' AS feature, COUNT(DISTINCT CAST(DO_borough_index AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'license_index' AS feature, COUNT(DISTINCT CAST(license_index AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'trip_time' AS feature, COUNT(DISTINCT CAST(trip_time AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'has_toll' AS feature, COUNT(DISTINCT CAST(has_toll AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'has_airport_fee' AS feature, COUNT(DISTINCT CAST(has_airport_fee AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'has_congestion_surcharge' AS feature, COUNT(DISTINCT CAST(has_congestion_surcharge AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'hour_of_day' AS feature, COUNT(DISTINCT CAST(hour_of_day AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'day_of_week' AS feature, COUNT(DISTINCT CAST(day_of_week AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'month' AS feature, COUNT(DISTINCT CAST(month AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'is_weekend' AS feature, COUNT(DISTINCT CAST(is_weekend AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'wait_time_secs' AS feature, COUNT(DISTINCT CAST(wait_time_secs AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'demand_zscore' AS feature, COUNT(DISTINCT CAST(demand_zscore AS DOUBLE)) AS distinct_values FROM valid
UNION ALL SELECT 'high_demand' AS feature, COUNT(DISTINCT CAST(high_demand AS DOUBLE)) AS distinct_values FROM valid
)
SELECT feature, distinct_values, distinct_values <= 300 AS is_categorical FROM counts
