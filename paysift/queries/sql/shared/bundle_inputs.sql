-- The scaled features of every row of "subjects" (id and features) under every complete bundle.
-- uses: complete_bundles
SELECT bundle_name, id,
    [$components,
     (amount - scaler.amount_center) / scaler.amount_scale,
     (hour - scaler.hour_center) / scaler.hour_scale] AS x
FROM subjects, complete_bundles
