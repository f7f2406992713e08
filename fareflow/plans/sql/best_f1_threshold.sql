-- uses: score_levels
, curve AS (
    SELECT model, split, score,
           SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
           SUM(pos) OVER (PARTITION BY model, split) AS positives
    FROM score_levels
    WINDOW w AS (PARTITION BY model, split ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rated AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN positives = 0 THEN 0.0 ELSE tp / positives END AS recall
    FROM curve
),
f AS (
    SELECT *, CASE WHEN positives + tp + fp = 0 THEN 0.0
                   ELSE 2 * tp / (positives + tp + fp) END AS f1
    FROM rated
)
SELECT model, split,
       CASE WHEN positives > 0 THEN score END AS threshold,
       CASE WHEN positives > 0 THEN precision END AS precision,
       CASE WHEN positives > 0 THEN recall END AS recall,
       CASE WHEN positives > 0 THEN f1 END AS f1
FROM f
QUALIFY ROW_NUMBER() OVER (PARTITION BY model, split ORDER BY f1 DESC, score ASC) = 1
