-- uses: loaded_trips
, flags AS (
    SELECT COALESCE(trip_miles > 0.5 AND trip_miles <= 30 AND trip_time >= 180
                    AND trip_time <= 4500 AND base_passenger_fare > 3
                    AND base_passenger_fare <= 110 AND driver_pay > 0 AND driver_pay <= 80,
                    FALSE) AS r1,
           COALESCE(tips <= 20, FALSE) AS r2,
           COALESCE(shared_match_flag <> 'Y', FALSE) AS r3,
           COALESCE(base_passenger_fare / NULLIF(trip_miles, 0) BETWEEN 2 AND 25, FALSE) AS r4
    FROM loaded_trips
),
counts AS (
    SELECT COUNT(*) AS s0,
           COUNT(*) FILTER (WHERE r1) AS s1,
           COUNT(*) FILTER (WHERE r1 AND r2) AS s2,
           COUNT(*) FILTER (WHERE r1 AND r2 AND r3) AS s3,
           COUNT(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) AS s4
    FROM flags
)
SELECT 0 AS step, 'loaded' AS rule, s0 AS rows_remaining, 0 AS rows_removed FROM counts
UNION ALL SELECT 1, 'outlier_bounds', s1, s0 - s1 FROM counts
UNION ALL SELECT 2, 'tip_cap', s2, s1 - s2 FROM counts
UNION ALL SELECT 3, 'single_rider', s3, s2 - s3 FROM counts
UNION ALL SELECT 4, 'fare_per_mile_band', s4, s3 - s4 FROM counts
