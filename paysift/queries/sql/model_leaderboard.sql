-- uses: binary_metrics, roc_auc
SELECT model_name,
    row_number() OVER (
        ORDER BY f1 DESC,
            list_position(['logistic_regression', 'random_forest', 'boosted_trees'], model_name) NULLS LAST,
            model_name
    )::INTEGER AS position,
    f1, precision, recall, roc_auc.roc_auc, position = 1 AND f1 > 0 AS is_best
FROM binary_metrics JOIN roc_auc USING (model_name)
