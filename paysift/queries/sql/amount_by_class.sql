-- uses: usable_payments
SELECT class_label, count(*) AS n_rows,
    round_even(round(100 * avg(amount), 8), 0) / 100 AS avg_amount,
    min(amount) AS min_amount,
    quantile_cont(amount, 0.25) AS q1,
    quantile_cont(amount, 0.5) AS median_amount,
    quantile_cont(amount, 0.75) AS q3,
    quantile_cont(amount, 0.99) AS p99,
    max(amount) AS max_amount
FROM usable_payments GROUP BY class_label
