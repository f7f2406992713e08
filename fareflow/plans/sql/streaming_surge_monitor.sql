-- uses: loaded_trips cleaned_trips labelled_trips
SELECT PULocationID, CAST(floor(epoch(request_datetime) / 900) AS BIGINT) AS time_bucket,
       make_timestamp(CAST(floor(epoch(request_datetime) / 900) AS BIGINT) * 900 * 1000000) AS bucket_start,
       COUNT(*) AS labelled_trips, COUNT(*) FILTER (is_surge = 1) AS surge_trips,
       AVG(is_surge) AS surge_share, AVG(surge_multiplier) AS mean_multiplier
FROM labelled_trips
WHERE source_table = 'hv_trips' AND is_surge IS NOT NULL
GROUP BY ALL
