-- uses: hourly_payments, complete_bundles
SELECT txn_id, $components,
    CASE WHEN isfinite(amount) THEN (amount - scaler.amount_center) / scaler.amount_scale END AS amount,
    (hour - scaler.hour_center) / scaler.hour_scale AS hour,
    class_label
FROM hourly_payments, complete_bundles WHERE age = 1
