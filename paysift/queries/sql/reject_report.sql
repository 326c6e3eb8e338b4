-- uses: parsed_requests
SELECT merchant_id, split_part(problem, ':', 1) AS field, split_part(problem, ':', 2) AS reason,
    count(*) AS n_requests, merchant_requests, max(received_at) AS last_received_at
FROM (
    SELECT merchant_id, received_at, merchant_requests, unnest(errors) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY merchant_id) AS merchant_requests FROM parsed_requests)
)
GROUP BY ALL
