-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hvfhs_license_num, PULocationID, hour_of_day, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) / COUNT(*) AS surge_rate
FROM labelled_trips
WHERE is_surge IS NOT NULL
GROUP BY 1, 2, 3
