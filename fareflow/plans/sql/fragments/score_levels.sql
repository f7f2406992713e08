score_levels AS (
    SELECT model, split, score,
           COUNT(*) FILTER (WHERE label = 1) AS pos,
           COUNT(*) FILTER (WHERE label = 0) AS neg
    FROM scored_trips
    GROUP BY model, split, score
),
split_auc AS (
    SELECT model, split, SUM(pos) AS positives, SUM(neg) AS negatives,
           CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                THEN SUM(pos * (COALESCE(neg_below, 0) + 0.5 * neg)) / (SUM(pos) * SUM(neg))
           END AS auc
    FROM (SELECT *, SUM(neg) OVER (PARTITION BY model, split ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
          FROM score_levels)
    GROUP BY model, split
)
