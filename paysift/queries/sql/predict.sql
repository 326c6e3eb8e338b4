-- uses: payment_subjects AS subjects, bundle_probabilities
SELECT bundle_name, id AS txn_id, probability, (probability > 0.5e0)::INTEGER AS predicted
FROM bundle_probabilities
