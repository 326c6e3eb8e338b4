-- uses: usable_payments
SELECT txn_id, [$features] AS features, class_label FROM usable_payments
