-- uses: usable_payments
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (class_label = 1) AS frauds, n - (n + 4) // 5 AS places,
        -- The nearest whole share of the places, a half going to the other class.
        coalesce((2 * frauds * places + n - 1) // nullif(2 * n, 0), 0) AS train_frauds,
        greatest(train_frauds, places - train_frauds) AS larger
    FROM usable_payments
)
SELECT stage, n_rows, n_fraud, n_rows - n_fraud AS n_legitimate, n_synthetic,
    round_even(1e6 * n_fraud / nullif(n_rows, 0), 0) / 1e4 AS fraud_rate_pct
FROM (
    SELECT unnest(['all', 'train', 'test', 'train_balanced']) AS stage,
        unnest([n, places, n - places, 2 * larger]) AS n_rows,
        unnest([frauds, train_frauds, frauds - train_frauds, larger]) AS n_fraud,
        unnest([0, 0, 0, 2 * larger - places]) AS n_synthetic
    FROM sizes
)
