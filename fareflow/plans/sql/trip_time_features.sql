-- uses: loaded_trips cleaned_trips
SELECT request_datetime, pickup_datetime, hour_of_day, day_of_week, month,
       CAST(day_of_week IN (1, 7) AS INTEGER) AS is_weekend,
       CASE WHEN raw_wait < 0 THEN NULL ELSE raw_wait END AS wait_time_secs
FROM cleaned_trips
