-- uses: scored_rows
WITH ranked AS (
    SELECT model_name, merchant_id, scored_rows.class_label, probability > 0.5e0 AS flagged,
        rank() OVER (PARTITION BY model_name, merchant_id ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, merchant_id, probability) - 1) / 2 AS mid_rank
    FROM scored_rows LEFT JOIN card_transactions USING (txn_id)
),
counted AS (
    SELECT model_name, merchant_id, $cells,
        (sum(mid_rank) FILTER (class_label = 1) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS exact_auc
    FROM ranked GROUP BY model_name, merchant_id
)
SELECT * EXCLUDE (exact_auc), $metrics, round_even(round(1e4 * exact_auc, 8), 0) / 1e4 AS roc_auc
FROM counted
