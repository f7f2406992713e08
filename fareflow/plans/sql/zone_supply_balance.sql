-- uses: loaded_trips cleaned_trips labelled_trips
, requested AS (
    SELECT PULocationID AS zone_id, CAST(floor(epoch(request_datetime) / 900) AS BIGINT) AS time_bucket,
           COUNT(*) AS requests, COUNT(*) FILTER (is_surge = 1) AS surge_trips
    FROM labelled_trips
    WHERE PULocationID IS NOT NULL
    GROUP BY ALL
),
arrived AS (
    SELECT DOLocationID AS zone_id, CAST(floor(epoch(dropoff_datetime) / 900) AS BIGINT) AS time_bucket,
           COUNT(*) AS arrivals
    FROM labelled_trips
    GROUP BY ALL
)
SELECT zone_id, time_bucket, COALESCE(requests, 0) AS requests, COALESCE(arrivals, 0) AS arrivals,
       COALESCE(arrivals, 0) - COALESCE(requests, 0) AS balance, COALESCE(surge_trips, 0) AS surge_trips,
       surge_trips / requests AS surge_share
FROM requested FULL JOIN arrived USING (zone_id, time_bucket)
