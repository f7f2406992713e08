-- uses: score_levels
SELECT model, split, positives, negatives, auc FROM split_auc
