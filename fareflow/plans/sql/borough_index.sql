-- uses: loaded_trips cleaned_trips zone_lookup
, sides AS (
    SELECT 'PU' AS side, pu.Borough AS borough
    FROM cleaned_trips t LEFT JOIN zone_lookup pu ON pu.location_id = t.PULocationID
    UNION ALL
    SELECT 'DO', du.Borough
    FROM cleaned_trips t LEFT JOIN zone_lookup du ON du.location_id = t.DOLocationID
),
counts AS (SELECT side, borough, COUNT(*) AS trips FROM sides GROUP BY ALL)
SELECT side, borough, trips,
       CAST(CASE WHEN borough IS NULL
                 THEN COUNT(borough) OVER (PARTITION BY side)
                 ELSE ROW_NUMBER() OVER (PARTITION BY side, borough IS NULL
                                         ORDER BY trips DESC, borough) - 1 END AS DOUBLE)
           AS borough_index
FROM counts
