-- uses: loaded_trips cleaned_trips
SELECT driver_pay, base_passenger_fare,
       CASE WHEN driver_pay / NULLIF(base_passenger_fare, 0) > 2 THEN 2.0
            ELSE driver_pay / NULLIF(base_passenger_fare, 0) END AS driver_pay_ratio
FROM cleaned_trips
