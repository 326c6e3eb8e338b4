-- Every complete bundle's probability for every usable payment.
-- uses: usable_payments, payment_subjects AS subjects, bundle_probabilities
SELECT txn_id, class_label, bundle_name, age, threshold, probability
FROM usable_payments JOIN bundle_probabilities ON id = txn_id
