-- uses: loaded_trips zone_lookup
SELECT pu.Borough AS pu_borough, du.Borough AS do_borough, COUNT(*) AS trips,
       AVG(t.base_passenger_fare) AS avg_fare
FROM loaded_trips t
LEFT JOIN zone_lookup pu ON pu.location_id = t.PULocationID
LEFT JOIN zone_lookup du ON du.location_id = t.DOLocationID
GROUP BY 1, 2
