-- Each subject's probability under each complete bundle.
-- uses: tree_values
WITH
models AS (
    SELECT bundle_name, age, threshold, classifier.kind, classifier.intercept, classifier.weights
    FROM complete_bundles
),
trees AS (
    SELECT bundle_name, id, count(*) AS n_trees,
        list_reduce(list(leaf ORDER BY tree_no), lambda a, b: a + b) AS total
    FROM tree_values GROUP BY ALL
)
SELECT bundle_name, age, threshold, id,
    CASE kind
        WHEN 'random_forest' THEN total / n_trees
        WHEN 'boosted_trees' THEN 1 / (1 + exp(-(intercept + total)))
        ELSE 1 / (1 + exp(-(intercept + list_dot_product(weights, x))))
    END AS probability
FROM bundle_inputs JOIN models USING (bundle_name) LEFT JOIN trees USING (bundle_name, id)
