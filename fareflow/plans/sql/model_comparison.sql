-- uses: score_levels split_counts
, per_model AS (
    SELECT m.model,
           (SELECT auc FROM split_auc a WHERE a.model = m.model AND a.split = 'validation')
               AS validation_auc,
           (SELECT auc FROM split_auc a WHERE a.model = m.model AND a.split = 'test') AS test_auc,
           t.accuracy AS test_accuracy,
           (t.f0 * t.s0 + t.f1_1 * t.s1) / t.rows AS test_f1,
           t.fp / NULLIF(t.fp + t.tn, 0) AS test_fp_rate,
           t.fn / NULLIF(t.fn + t.tp, 0) AS test_fn_rate
    FROM (SELECT DISTINCT model FROM scored_trips) m
    LEFT JOIN split_metrics t ON t.model = m.model AND t.split = 'test'
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY test_auc DESC NULLS LAST, model) AS INTEGER) AS rank
FROM per_model
