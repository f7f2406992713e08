zone_lookup AS (
    SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS location_id, Borough, Zone
    FROM taxi_zones
    WHERE TRY_CAST(trim(LocationID) AS BIGINT) IS NOT NULL
)
