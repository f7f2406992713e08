WITH valid AS (
    SELECT * FROM surge_features
    WHERE NOT (PULocationID IS NULL OR isnan(CAST(PULocationID AS DOUBLE))) AND NOT (DOLocationID IS NULL OR isnan(CAST(DOLocationID AS DOUBLE))) AND NOT (PU_borough_index IS NULL OR isnan(CAST(PU_borough_index AS DOUBLE))) AND NOT (DO_borough_index IS NULL OR isnan(CAST(DO_borough_index AS DOUBLE))) AND NOT (license_index IS NULL OR isnan(CAST(license_index AS DOUBLE))) AND NOT (trip_miles IS NULL OR isnan(CAST(trip_miles AS DOUBLE))) AND NOT (trip_time IS NULL OR isnan(CAST(trip_time AS DOUBLE))) AND NOT (base_passenger_fare IS NULL OR isnan(CAST(base_passenger_fare AS DOUBLE))) AND NOT (tips IS NULL OR isnan(CAST(tips AS DOUBLE))) AND NOT (driver_pay IS NULL OR isnan(CAST(driver_pay AS DOUBLE))) AND NOT (fare_per_mile IS NULL OR isnan(CAST(fare_per_mile AS DOUBLE))) AND NOT (fare_per_min IS NULL OR isnan(CAST(fare_per_min AS DOUBLE))) AND NOT (driver_pay_ratio IS NULL OR isnan(CAST(driver_pay_ratio AS DOUBLE))) AND NOT (has_toll IS NULL OR isnan(CAST(has_toll AS DOUBLE))) AND NOT (has_airport_fee IS NULL OR isnan(CAST(has_airport_fee AS DOUBLE))) AND NOT (has_congestion_surcharge IS NULL OR isnan(CAST(has_congestion_surcharge AS DOUBLE))) AND NOT (hour_of_day IS NULL OR isnan(CAST(hour_of_day AS DOUBLE))) AND NOT (day_of_week IS NULL OR isnan(CAST(day_of_week AS DOUBLE))) AND NOT (month IS NULL OR isnan(CAST(month AS DOUBLE))) AND NOT (is_weekend IS NULL OR isnan(CAST(is_weekend AS DOUBLE))) AND NOT (wait_time_secs IS NULL OR isnan(CAST(wait_time_secs AS DOUBLE))) AND NOT (demand_zscore IS NULL OR isnan(CAST(demand_zscore AS DOUBLE))) AND NOT (high_demand IS NULL OR isnan(CAST(high_demand AS DOUBLE)))
)
SELECT 'PULocationID' AS feature, COUNT(*) AS n, AVG(CAST(PULocationID AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(PULocationID AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'DOLocationID' AS feature, COUNT(*) AS n, AVG(CAST(DOLocationID AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(DOLocationID AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'PU_borough_index' AS feature, COUNT(*) AS n, AVG(CAST(PU_borough_index AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(PU_borough_index AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'DO_borough_index' AS feature, COUNT(*) AS n, AVG(CAST(DO_borough_index AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(DO_borough_index AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'license_index' AS feature, COUNT(*) AS n, AVG(CAST(license_index AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(license_index AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'trip_miles' AS feature, COUNT(*) AS n, AVG(CAST(trip_miles AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(trip_miles AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'trip_time' AS feature, COUNT(*) AS n, AVG(CAST(trip_time AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(trip_time AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'base_passenger_fare' AS feature, COUNT(*) AS n, AVG(CAST(base_passenger_fare AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(base_passenger_fare AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'tips' AS feature, COUNT(*) AS n, AVG(CAST(tips AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(tips AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'driver_pay' AS feature, COUNT(*) AS n, AVG(CAST(driver_pay AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(driver_pay AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'fare_per_mile' AS feature, COUNT(*) AS n, AVG(CAST(fare_per_mile AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(fare_per_mile AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'fare_per_min' AS feature, COUNT(*) AS n, AVG(CAST(fare_per_min AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(fare_per_min AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'driver_pay_ratio' AS feature, COUNT(*) AS n, AVG(CAST(driver_pay_ratio AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(driver_pay_ratio AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'has_toll' AS feature, COUNT(*) AS n, AVG(CAST(has_toll AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(has_toll AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'has_airport_fee' AS feature, COUNT(*) AS n, AVG(CAST(has_airport_fee AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(has_airport_fee AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'has_congestion_surcharge' AS feature, COUNT(*) AS n, AVG(CAST(has_congestion_surcharge AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(has_congestion_surcharge AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'hour_of_day' AS feature, COUNT(*) AS n, AVG(CAST(hour_of_day AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(hour_of_day AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'day_of_week' AS feature, COUNT(*) AS n, AVG(CAST(day_of_week AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(day_of_week AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'month' AS feature, COUNT(*) AS n, AVG(CAST(month AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(month AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'is_weekend' AS feature, COUNT(*) AS n, AVG(CAST(is_weekend AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(is_weekend AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'wait_time_secs' AS feature, COUNT(*) AS n, AVG(CAST(wait_time_secs AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(wait_time_secs AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'demand_zscore' AS feature, COUNT(*) AS n, AVG(CAST(demand_zscore AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(demand_zscore AS DOUBLE)) AS stddev FROM valid
UNION ALL SELECT 'high_demand' AS feature, COUNT(*) AS n, AVG(CAST(high_demand AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(high_demand AS DOUBLE)) AS stddev FROM valid
