-- uses: split_counts
SELECT model, split, rows, accuracy,
       (f0 * s0 + f1_1 * s1) / rows AS f1,
       (p0 * s0 + p1 * s1) / rows AS weighted_precision,
       (r0 * s0 + r1 * s1) / rows AS weighted_recall
FROM split_metrics
