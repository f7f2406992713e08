-- uses: loaded_trips cleaned_trips labelled_trips demand_scores
, per_zone AS (
    SELECT t.PULocationID,
           COUNT(*) FILTER (WHERE s.high_demand = 1) AS high_demand_trips,
           COUNT(*) FILTER (WHERE s.high_demand = 1 AND t.is_surge = 1) AS high_demand_surge_trips,
           COUNT(*) FILTER (WHERE s.high_demand = 0) AS other_trips,
           COUNT(*) FILTER (WHERE s.high_demand = 0 AND t.is_surge = 1) AS other_surge_trips,
           COUNT(*) FILTER (WHERE s.high_demand IS NULL) AS unscored_trips
    FROM labelled_trips t
    LEFT JOIN scored_buckets s
      ON s.PULocationID = t.PULocationID AND s.time_bucket = t.time_bucket
    WHERE t.is_surge IS NOT NULL
    GROUP BY 1
), shares AS (
    SELECT *,
           high_demand_surge_trips / NULLIF(high_demand_trips, 0) AS high_demand_surge_share,
           other_surge_trips / NULLIF(other_trips, 0) AS other_surge_share
    FROM per_zone
)
SELECT PULocationID, high_demand_trips, high_demand_surge_trips, high_demand_surge_share,
       other_trips, other_surge_trips, other_surge_share, unscored_trips,
       high_demand_surge_share / NULLIF(other_surge_share, 0) AS surge_lift
FROM shares
