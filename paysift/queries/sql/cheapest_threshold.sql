-- uses: amount_by_threshold
WITH
costed AS (
    SELECT model_name, threshold, probability >= threshold AS flagged,
        if(isfinite(review_cost) AND review_cost >= 0, review_cost, 5) AS review,
        scored_rows.class_label
            * (amount + if(isfinite(chargeback_fee) AND chargeback_fee >= 0, chargeback_fee, 0)) AS loss
    FROM scored_rows JOIN card_transactions USING (txn_id)
        LEFT JOIN merchant_costs USING (merchant_id), threshold_grid
    WHERE isfinite(amount) AND amount >= 0
),
totals AS (
    SELECT model_name, threshold, count(*) FILTER (flagged) AS n_alerts,
        round(sum(if(flagged, review, loss)), 2) AS total_cost,
        round(sum(if(flagged, loss - review, 0)), 2) AS saving
    FROM costed GROUP BY ALL
)
SELECT model_name, threshold, n_alerts, missed_amount, total_cost, saving
FROM totals JOIN amount_by_threshold USING (model_name, threshold)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold) = 1
