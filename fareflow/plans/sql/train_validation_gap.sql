-- uses: score_levels
SELECT model,
       MAX(auc) FILTER (WHERE split = 'train') AS train_auc,
       MAX(auc) FILTER (WHERE split = 'validation') AS validation_auc,
       MAX(auc) FILTER (WHERE split = 'train') - MAX(auc) FILTER (WHERE split = 'validation') AS gap
FROM split_auc
GROUP BY model
