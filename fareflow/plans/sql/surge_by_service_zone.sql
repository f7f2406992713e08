-- uses: loaded_trips cleaned_trips labelled_trips
, service_zones AS (
    SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS location_id, service_zone
    FROM taxi_zones
    WHERE TRY_CAST(trim(LocationID) AS BIGINT) IS NOT NULL
)
SELECT z.service_zone, COUNT(*) AS labelled_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) / COUNT(*) AS surge_share,
       AVG(surge_multiplier) AS mean_multiplier
FROM labelled_trips t LEFT JOIN service_zones z ON z.location_id = t.PULocationID
WHERE t.is_surge IS NOT NULL
GROUP BY 1
