-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hvfhs_license_num, is_surge, COUNT(*) AS trips,
       AVG(base_passenger_fare) AS mean_fare,
       AVG(driver_pay) AS mean_driver_pay,
       AVG(CASE WHEN driver_pay / NULLIF(base_passenger_fare, 0) > 2 THEN 2
                ELSE driver_pay / NULLIF(base_passenger_fare, 0) END) AS mean_pay_ratio,
       SUM(driver_pay) / NULLIF(SUM(base_passenger_fare), 0) AS pay_share
FROM labelled_trips
WHERE is_surge IS NOT NULL
GROUP BY 1, 2
