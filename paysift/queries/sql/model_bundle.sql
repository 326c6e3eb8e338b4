-- uses: payment_scores
WITH working AS (
    SELECT bundle_name, bundles.age, meta.model_name, bundles.threshold, meta.tuned_metrics.f1 AS tuned_f1,
        count(probability) AS n_scored, avg(probability) AS mean_probability
    FROM complete_bundles bundles LEFT JOIN payment_scores USING (bundle_name)
    GROUP BY ALL
)
SELECT bundle_name,
    concat_ws(',', if(classifier IS NULL, 'classifier', NULL), if(scaler IS NULL, 'scaler', NULL),
        if(meta IS NULL, 'meta', NULL)) AS missing,
    age IS NOT NULL AS loadable, coalesce(age = 1, false) AS is_live,
    model_name, threshold, tuned_f1, n_scored, mean_probability
FROM model_bundles LEFT JOIN working USING (bundle_name)
