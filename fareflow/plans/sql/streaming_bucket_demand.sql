-- uses: loaded_trips cleaned_trips
SELECT PULocationID, time_bucket, make_timestamp(time_bucket * 900 * 1000000) AS bucket_start,
       COUNT(*) AS trips_in_window
FROM cleaned_trips
WHERE source_table = 'hv_trips'
GROUP BY PULocationID, time_bucket
