-- uses: loaded_trips cleaned_trips labelled_trips zone_lookup
, per_zone AS (
    SELECT PULocationID, COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
           COUNT(*) AS labelled_trips
    FROM labelled_trips WHERE is_surge IS NOT NULL
    GROUP BY PULocationID
    HAVING COUNT(*) FILTER (WHERE is_surge = 1) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY surge_trips DESC, PULocationID) AS INTEGER) AS rank,
       p.PULocationID, z.Zone AS zone_name, z.Borough AS borough, surge_trips, labelled_trips,
       surge_trips / labelled_trips AS surge_share
FROM per_zone p LEFT JOIN zone_lookup z ON z.location_id = p.PULocationID
QUALIFY rank <= 10
