-- uses: loaded_trips
, w AS (
    SELECT PULocationID, CAST(hour(request_datetime) AS INTEGER) AS hour_of_day,
           CAST(floor(epoch(pickup_datetime)) AS BIGINT)
               - CAST(floor(epoch(request_datetime)) AS BIGINT) AS raw_wait
    FROM loaded_trips
)
SELECT PULocationID, hour_of_day, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE raw_wait IS NULL OR raw_wait < 0) AS null_waits,
       AVG(CASE WHEN raw_wait >= 0 THEN raw_wait END) AS avg_wait_secs
FROM w GROUP BY 1, 2
