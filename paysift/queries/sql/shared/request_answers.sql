-- Every complete bundle's answer to every valid request.
-- uses: request_subjects AS subjects, bundle_probabilities
SELECT request_id, received_at, received_on, amount, bundle_name, age, probability, $response
FROM valid_requests JOIN bundle_probabilities ON id = request_id
