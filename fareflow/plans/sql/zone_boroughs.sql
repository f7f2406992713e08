-- uses: loaded_trips cleaned_trips zone_lookup
SELECT t.PULocationID, t.DOLocationID, pu.Borough AS PU_Borough, du.Borough AS DO_Borough
FROM cleaned_trips t
LEFT JOIN zone_lookup pu ON pu.location_id = t.PULocationID
LEFT JOIN zone_lookup du ON du.location_id = t.DOLocationID
