-- uses: loaded_trips
SELECT source_table, CAST(date_trunc('month', request_datetime) AS DATE) AS month_start,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_zone,
       COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_congestion,
       COUNT(*) FILTER (WHERE airport_fee IS NULL) AS null_airport_fee,
       COUNT(*) FILTER (WHERE shared_match_flag IS NULL) AS null_shared_match
FROM loaded_trips
GROUP BY ALL
