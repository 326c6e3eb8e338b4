-- One row per request, with its errors and typed inputs.
-- uses: request_fields
WITH gathered AS (
    SELECT request_id, merchant_id, sent_at, received_at, well_formed,
        if(well_formed,
           coalesce(list(field || ':' || reason ORDER BY place) FILTER (reason IS NOT NULL), []),
           ['body:malformed']) AS errors
    FROM request_fields
    GROUP BY request_id, merchant_id, sent_at, received_at, well_formed
),
inputs AS (
    FROM (SELECT request_id, if(field = 'Time', 'time_s', lower(field)) AS name, value FROM request_fields)
    PIVOT (max(value) FOR name IN (time_s, amount, $components))
)
SELECT * FROM gathered JOIN inputs USING (request_id)
