-- The valid requests, as rows for bundles to score.
-- uses: valid_requests
SELECT request_id AS id, $features FROM valid_requests
