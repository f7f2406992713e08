-- uses: loaded_trips cleaned_trips labelled_trips zone_lookup
SELECT z.Borough AS borough, COUNT(*) AS labelled_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) / COUNT(*) AS surge_share,
       AVG(surge_multiplier) AS mean_multiplier
FROM labelled_trips t LEFT JOIN zone_lookup z ON z.location_id = t.PULocationID
WHERE t.is_surge IS NOT NULL
GROUP BY 1
