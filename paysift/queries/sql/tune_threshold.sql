-- uses: payment_scores, threshold_grid
WITH curve AS (
    SELECT *, $metrics
    FROM (
        SELECT threshold, $cells
        FROM (
            SELECT grid.threshold, class_label, probability >= grid.threshold AS flagged
            FROM threshold_grid grid LEFT JOIN payment_scores ON age = 1
        )
        GROUP BY threshold
    )
)
SELECT bundle_name, meta.model_name, meta.metrics.f1 AS stored_f1,
    meta.best_threshold AS previous_threshold, curve.threshold AS best_threshold,
    f1 AS tuned_f1, precision AS tuned_precision, recall AS tuned_recall, tp + fp + fn + tn AS n_rows
FROM complete_bundles, curve WHERE age = 1
ORDER BY f1 DESC, curve.threshold LIMIT 1
