-- uses: usable_payments, payment_subjects AS subjects, tree_values
WITH
sizes AS (
    SELECT bundle_name, classifier.kind, classifier.intercept,
        unnest(generate_series(1, list_unique([node.tree_no FOR node IN classifier.nodes])::BIGINT)) AS n_trees
    FROM complete_bundles WHERE classifier.kind <> 'logistic_regression'
),
staged AS (
    SELECT bundle_name, class_label, count(*) OVER so_far AS n_trees, sum(leaf) OVER so_far AS total
    FROM tree_values JOIN usable_payments ON id = txn_id
    WINDOW so_far AS (PARTITION BY bundle_name, id ORDER BY tree_no)
),
scored AS (
    SELECT *, if(kind = 'random_forest', total / n_trees, 1 / (1 + exp(-(intercept + total)))) AS probability,
        probability > 0.5e0 AS flagged
    FROM sizes LEFT JOIN staged USING (bundle_name, n_trees)
)
SELECT * EXCLUDE (tn)
FROM (
    SELECT bundle_name, n_trees::INTEGER AS n_trees,
        avg(-ln(greatest(if(class_label = 1, probability, 1 - probability), 1e-15)))
            FILTER (class_label IS NOT NULL) AS log_loss,
        $cells
    FROM scored GROUP BY bundle_name, n_trees
)
