-- uses: loaded_trips
SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, hvfhs_license_num,
       COUNT(*) AS trips, SUM(base_passenger_fare) AS fare_total,
       AVG(base_passenger_fare) AS avg_fare
FROM loaded_trips
GROUP BY ALL
