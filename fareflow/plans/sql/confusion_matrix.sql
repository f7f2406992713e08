-- uses: split_counts
SELECT model, split, 0.0 AS label, 0.0 AS prediction, 'TN' AS cell, tn AS rows FROM split_counts
UNION ALL SELECT model, split, 0.0, 1.0, 'FP', fp FROM split_counts
UNION ALL SELECT model, split, 1.0, 0.0, 'FN', fn FROM split_counts
UNION ALL SELECT model, split, 1.0, 1.0, 'TP', tp FROM split_counts
