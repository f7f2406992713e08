-- uses: loaded_trips
, long AS (
    UNPIVOT (SELECT trip_miles, CAST(trip_time AS DOUBLE) AS trip_time, base_passenger_fare,
                    tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay
             FROM loaded_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE v
),
names(column_name) AS (
    VALUES ('trip_miles'), ('trip_time'), ('base_passenger_fare'), ('tolls'), ('bcf'),
           ('sales_tax'), ('congestion_surcharge'), ('airport_fee'), ('tips'), ('driver_pay')
)
SELECT n.column_name, COUNT(l.v) AS n, AVG(l.v) AS mean, STDDEV_SAMP(l.v) AS stddev,
       MIN(l.v) AS min, MAX(l.v) AS max
FROM names n LEFT JOIN long l ON l.column_name = n.column_name
GROUP BY n.column_name
