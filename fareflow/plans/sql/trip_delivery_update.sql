-- uses: loaded_trips cleaned_trips labelled_trips
, earlier_medians AS (
    SELECT hvfhs_license_num, PULocationID, hour_of_day, day_of_week,
           quantile_disc(fare_per_mile, 0.5) AS earlier_median
    FROM cleaned_trips
    WHERE source_table = 'legacy_trips'
    GROUP BY ALL
),
both_labels AS (
    SELECT t.hvfhs_license_num, CAST(date_trunc('month', t.request_datetime) AS DATE) AS request_month,
           t.source_table = 'hv_trips' AS is_new, t.is_surge,
           CASE WHEN t.source_table = 'legacy_trips' AND t.PULocationID IS NOT NULL
                THEN t.fare_per_mile / e.earlier_median >= 1.25 END AS was_surge
    FROM labelled_trips t
    LEFT JOIN earlier_medians e USING (hvfhs_license_num, PULocationID, hour_of_day, day_of_week)
)
SELECT hvfhs_license_num, request_month,
       COUNT(*) FILTER (NOT is_new) AS earlier_trips, COUNT(*) FILTER (is_new) AS new_trips,
       COUNT(*) FILTER (was_surge) AS surge_before,
       COUNT(*) FILTER (was_surge AND is_surge = 0) AS surge_lost,
       COUNT(*) FILTER (NOT was_surge AND is_surge = 1) AS surge_gained,
       COUNT(*) FILTER (is_new AND is_surge = 1) AS new_surge_trips
FROM both_labels
GROUP BY ALL
