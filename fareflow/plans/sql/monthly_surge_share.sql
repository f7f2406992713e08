-- uses: loaded_trips cleaned_trips labelled_trips
SELECT hvfhs_license_num, CAST(date_trunc('month', request_datetime) AS DATE) AS month_start,
       COUNT(*) AS labelled_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) AS surge_trips,
       COUNT(*) FILTER (WHERE is_surge = 1) / COUNT(*) AS surge_share
FROM labelled_trips
WHERE is_surge IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
