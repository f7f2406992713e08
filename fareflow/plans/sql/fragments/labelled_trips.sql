fare_baseline AS (
    SELECT hvfhs_license_num, PULocationID, hour_of_day, day_of_week,
           COUNT(*) AS trips,
           quantile_disc(fare_per_mile, 0.5) AS median_fare_per_mile
    FROM cleaned_trips
    GROUP BY ALL
),
labelled_trips AS (
    SELECT t.*, b.median_fare_per_mile,
           t.fare_per_mile / NULLIF(b.median_fare_per_mile, 0) AS surge_multiplier,
           CAST(t.fare_per_mile / NULLIF(b.median_fare_per_mile, 0) >= 1.25 AS INTEGER) AS is_surge
    FROM cleaned_trips t
    LEFT JOIN fare_baseline b
      ON t.hvfhs_license_num = b.hvfhs_license_num AND t.PULocationID = b.PULocationID
     AND t.hour_of_day = b.hour_of_day AND t.day_of_week = b.day_of_week
)
