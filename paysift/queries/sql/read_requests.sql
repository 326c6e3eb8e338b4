-- uses: parsed_requests
SELECT request_id, well_formed, time_s, amount, $components FROM parsed_requests
