-- uses: scored_rows, threshold_grid
SELECT model_name, threshold,
    round(sum(if(flagged AND fraud, amount, 0)), 2) AS caught_amount,
    round(sum(if(NOT flagged AND fraud, amount, 0)), 2) AS missed_amount,
    round(sum(if(flagged AND NOT fraud, amount, 0)), 2) AS blocked_amount
FROM (
    SELECT model_name, threshold, amount,
        probability >= threshold AS flagged, scored_rows.class_label = 1 AS fraud
    FROM scored_rows JOIN card_transactions USING (txn_id), threshold_grid
    WHERE isfinite(amount) AND amount >= 0
)
GROUP BY ALL
