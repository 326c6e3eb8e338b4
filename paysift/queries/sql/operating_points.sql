-- uses: score_curves, roc_auc
WITH budgets AS (SELECT *, unnest([1, 5, 10, 50]) AS budget_per_mille FROM roc_auc)
SELECT budgets.model_name, budget_per_mille, cutoff, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
    coalesce(tp, 0) / nullif(n_fraud, 0) AS recall
FROM budgets LEFT JOIN score_curves
    ON budgets.model_name = score_curves.model_name AND 1000 * fp <= budget_per_mille * n_legitimate
QUALIFY row_number() OVER (PARTITION BY budgets.model_name, budget_per_mille ORDER BY cutoff) = 1
