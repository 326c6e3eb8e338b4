-- The bundles with all their pieces; age 1 is the live one.
SELECT *,
    coalesce(meta.best_threshold, 0.5e0) AS threshold,
    row_number() OVER (ORDER BY saved_at DESC, bundle_name DESC) AS age
FROM model_bundles
WHERE scaler IS NOT NULL AND classifier IS NOT NULL AND meta IS NOT NULL
