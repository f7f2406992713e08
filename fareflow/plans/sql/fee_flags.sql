-- uses: loaded_trips cleaned_trips
SELECT tolls, airport_fee, congestion_surcharge,
       CAST(tolls > 0 AS INTEGER) AS has_toll,
       CAST(airport_fee > 0 AS INTEGER) AS has_airport_fee,
       CAST(congestion_surcharge > 0 AS INTEGER) AS has_congestion_surcharge
FROM cleaned_trips
