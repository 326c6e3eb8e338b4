-- The valid requests with their hour and day of arrival.
-- uses: parsed_requests
SELECT *, (trunc(time_s / 3600) % 24 + 24) % 24 AS hour, received_at::DATE AS received_on
FROM parsed_requests WHERE len(errors) = 0
