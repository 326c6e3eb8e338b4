-- The scorable payments, as rows for bundles to score.
-- uses: scorable_payments
SELECT txn_id AS id, $features FROM scorable_payments
