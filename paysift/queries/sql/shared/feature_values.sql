-- One row per usable payment and feature.
-- uses: usable_payments
SELECT txn_id, class_label, unnest($feature_names) AS feature, unnest([$features]) AS value
FROM usable_payments
