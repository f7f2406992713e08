-- uses: loaded_trips cleaned_trips labelled_trips
, surged AS (
    SELECT s.hvfhs_license_num, s.PULocationID,
           EXISTS (SELECT 1 FROM labelled_trips o
                   WHERE o.is_surge = 0 AND o.PULocationID = s.PULocationID
                     AND o.hvfhs_license_num <> s.hvfhs_license_num
                     AND abs(epoch_us(o.request_datetime) - epoch_us(s.request_datetime)) <= 900000000) AS can_switch,
           EXISTS (SELECT 1 FROM labelled_trips o
                   WHERE o.is_surge = 0 AND o.PULocationID = s.PULocationID
                     AND o.hvfhs_license_num = s.hvfhs_license_num
                     AND epoch_us(o.request_datetime) - epoch_us(s.request_datetime) BETWEEN 1 AND 900000000) AS can_wait
    FROM labelled_trips s
    WHERE s.is_surge = 1
)
SELECT hvfhs_license_num, PULocationID, COUNT(*) AS surge_trips,
       COUNT(*) FILTER (can_switch) AS switch_trips, COUNT(*) FILTER (can_wait) AS wait_trips,
       COUNT(*) FILTER (can_switch OR can_wait) AS avoidable_trips,
       COUNT(*) FILTER (can_switch OR can_wait) / COUNT(*) AS avoidable_share
FROM surged
GROUP BY ALL
