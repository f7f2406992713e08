-- uses: loaded_trips cleaned_trips labelled_trips zone_lookup
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, COUNT(*) AS labelled_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) / COUNT(*) AS surge_share,
       AVG(surge_multiplier) AS mean_multiplier
FROM labelled_trips t
LEFT JOIN zone_lookup pz ON pz.location_id = t.PULocationID
LEFT JOIN zone_lookup dz ON dz.location_id = t.DOLocationID
WHERE t.is_surge IS NOT NULL
GROUP BY 1, 2
