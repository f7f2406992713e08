-- uses: loaded_trips cleaned_trips
, long AS (
    UNPIVOT (SELECT base_passenger_fare, trip_miles, CAST(trip_time AS DOUBLE) AS trip_time,
                    driver_pay, tips, fare_per_mile FROM cleaned_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE v
),
names(column_name) AS (
    VALUES ('base_passenger_fare'), ('trip_miles'), ('trip_time'), ('driver_pay'), ('tips'),
           ('fare_per_mile')
)
SELECT n.column_name, COUNT(l.v) AS n, AVG(l.v) AS mean, STDDEV_SAMP(l.v) AS stddev,
       MIN(l.v) AS min, MAX(l.v) AS max
FROM names n LEFT JOIN long l ON l.column_name = n.column_name
GROUP BY n.column_name
