-- uses: loaded_trips
, counts AS (SELECT hvfhs_license_num, COUNT(*) AS num_trips FROM loaded_trips GROUP BY 1)
SELECT c.hvfhs_license_num, COALESCE(p.business_name, 'Unknown') AS business_name, c.num_trips,
       100.0 * c.num_trips / SUM(c.num_trips) OVER () AS pct
FROM counts c LEFT JOIN platform_names p ON p.hvfhs_license_num = c.hvfhs_license_num
ORDER BY c.num_trips, c.hvfhs_license_num
