-- uses: parsed_requests
SELECT request_id, len(errors) = 0 AS is_valid, len(errors)::INTEGER AS n_errors,
    coalesce(array_to_string(errors, ','), '') AS reasons
FROM parsed_requests
