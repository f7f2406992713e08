-- uses: score_levels split_counts
SELECT m.model, m.rows, a.auc, m.accuracy,
       (f0 * s0 + f1_1 * s1) / m.rows AS f1,
       (p0 * s0 + p1 * s1) / m.rows AS weighted_precision,
       (r0 * s0 + r1 * s1) / m.rows AS weighted_recall
FROM split_metrics m JOIN split_auc a ON a.model = m.model AND a.split = m.split
WHERE m.split = 'test'
