split_counts AS (
    SELECT model, split, COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM scored_trips
    GROUP BY model, split
),
split_stats AS (
    SELECT *,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           tn + fp AS s0, tp + fn AS s1
    FROM split_counts
),
split_metrics AS (
    SELECT *,
           CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
           CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
           (tp + tn) / rows AS accuracy
    FROM split_stats
)
