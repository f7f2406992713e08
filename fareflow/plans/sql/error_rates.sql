-- uses: split_counts
SELECT model, split,
       fp / NULLIF(fp + tn, 0) AS fp_rate, fn / NULLIF(fn + tp, 0) AS fn_rate,
       tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall
FROM split_counts
