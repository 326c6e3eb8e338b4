-- uses: label_correlation, amount_by_class
SELECT count(*) AS total_transactions,
    count(*) FILTER (class_label = 1) AS fraud_count,
    count(*) FILTER (class_label = 0) AS legitimate_count,
    round_even(1e6 * fraud_count / nullif(total_transactions, 0), 0) / 1e4 AS fraud_rate_pct,
    (SELECT avg_amount FROM amount_by_class WHERE class_label = 1) AS avg_fraud_amount,
    (SELECT avg_amount FROM amount_by_class WHERE class_label = 0) AS avg_legit_amount,
    array(SELECT feature FROM label_correlation WHERE top_positive ORDER BY position) AS top_positive_features,
    array(SELECT feature FROM label_correlation WHERE top_negative ORDER BY position) AS top_negative_features
FROM usable_payments
