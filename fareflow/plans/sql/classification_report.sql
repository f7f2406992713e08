-- uses: split_counts
SELECT model, split, 'No Surge' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support
FROM split_metrics
UNION ALL SELECT model, split, 'Surge', p1, r1, f1_1, s1 FROM split_metrics
UNION ALL SELECT model, split, 'accuracy', NULL, NULL, accuracy, rows FROM split_metrics
UNION ALL SELECT model, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_1) / 2, rows
FROM split_metrics
UNION ALL SELECT model, split, 'weighted avg', (p0 * s0 + p1 * s1) / rows,
       (r0 * s0 + r1 * s1) / rows, (f0 * s0 + f1_1 * s1) / rows, rows
FROM split_metrics
