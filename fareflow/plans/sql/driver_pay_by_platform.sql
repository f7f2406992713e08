-- uses: loaded_trips cleaned_trips
, r AS (SELECT hvfhs_license_num, driver_pay / NULLIF(base_passenger_fare, 0) AS ratio
        FROM cleaned_trips)
SELECT hvfhs_license_num, COUNT(*) AS trips,
       AVG(CASE WHEN ratio > 2 THEN 2.0 ELSE ratio END) AS avg_pay_ratio,
       COUNT(*) FILTER (WHERE ratio > 2) AS over_two
FROM r
GROUP BY hvfhs_license_num
