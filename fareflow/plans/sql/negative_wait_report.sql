-- uses: loaded_trips
, waits AS (
    SELECT hvfhs_license_num,
           CAST(floor(epoch(pickup_datetime)) AS BIGINT)
               - CAST(floor(epoch(request_datetime)) AS BIGINT) AS wait
    FROM loaded_trips
)
SELECT hvfhs_license_num, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE wait < 0) AS negative_waits,
       COUNT(*) FILTER (WHERE wait < 0) / COUNT(*) AS share,
       MIN(wait) AS min_wait_secs
FROM waits
GROUP BY hvfhs_license_num
