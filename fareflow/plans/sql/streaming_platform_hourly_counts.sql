-- uses: loaded_trips
SELECT hvfhs_license_num, date_trunc('hour', request_datetime) AS hour_start, COUNT(*) AS trips,
       SUM(base_passenger_fare) AS fare_total, SUM(driver_pay) AS driver_pay_total
FROM loaded_trips
WHERE source_table = 'hv_trips'
GROUP BY 1, 2
