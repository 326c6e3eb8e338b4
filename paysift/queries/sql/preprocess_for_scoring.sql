-- uses: valid_requests, complete_bundles
SELECT request_id, $components,
    (amount - scaler.amount_center) / scaler.amount_scale AS amount,
    (hour - scaler.hour_center) / scaler.hour_scale AS hour
FROM valid_requests, complete_bundles WHERE age = 1
