-- uses: hourly_payments
SELECT txn_id, $components, amount, class_label, hour FROM hourly_payments
