loaded_trips AS (
    SELECT hvfhs_license_num,
           CAST(request_datetime AS TIMESTAMP) AS request_datetime,
           CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
           CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
           CAST(PULocationID AS BIGINT) AS PULocationID,
           CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(trip_miles AS DOUBLE) AS trip_miles,
           CAST(trip_time AS BIGINT) AS trip_time,
           CAST(base_passenger_fare AS DOUBLE) AS base_passenger_fare,
           CAST(tolls AS DOUBLE) AS tolls,
           CAST(bcf AS DOUBLE) AS bcf,
           CAST(sales_tax AS DOUBLE) AS sales_tax,
           CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
           CAST(airport_fee AS DOUBLE) AS airport_fee,
           CAST(tips AS DOUBLE) AS tips,
           CAST(driver_pay AS DOUBLE) AS driver_pay,
           shared_request_flag, shared_match_flag,
           'hv_trips' AS source_table
    FROM hv_trips
    UNION ALL
    SELECT hvfhs_license_num,
           timezone('UTC', request_datetime),
           timezone('UTC', pickup_datetime),
           timezone('UTC', dropoff_datetime),
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           CAST(trip_miles AS DOUBLE), CAST(trip_time AS BIGINT),
           CAST(base_passenger_fare AS DOUBLE), CAST(tolls AS DOUBLE),
           CAST(bcf AS DOUBLE), CAST(sales_tax AS DOUBLE),
           CAST(congestion_surcharge AS DOUBLE), CAST(NULL AS DOUBLE),
           CAST(tips AS DOUBLE), CAST(driver_pay AS DOUBLE),
           shared_request_flag, shared_match_flag,
           'legacy_trips'
    FROM legacy_trips
)
