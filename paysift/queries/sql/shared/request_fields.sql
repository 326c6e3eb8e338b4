-- One row per request and required field, with its number or what is wrong with it.
WITH
requests AS (
    -- DuckDB's reader also takes trailing commas and other spellings of the non-finite numbers.
    SELECT *, regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS bare,
        coalesce(
            CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
            AND NOT regexp_matches(bare, ',\s*[}\]]|-NaN')
            AND NOT regexp_matches(regexp_replace(bare, 'NaN|Infinity', '', 'g'), '(?i)nan|inf'),
            false
        ) AS well_formed
    FROM (SELECT DISTINCT * FROM score_requests)
),
given AS (
    SELECT request_id, key AS field, arg_max(coalesce(value::VARCHAR, 'null'), id) AS token
    FROM requests, json_each(if(well_formed, body, '{}'))
    GROUP BY ALL
),
required AS (
    SELECT unnest(['Time', 'Amount'] || ['V' || n FOR n IN range(1, 29)]) AS field,
        unnest(range(30)) AS place
),
typed AS (
    SELECT *, if(token LIKE '"%', token ->> '', token) AS text,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(text AS DOUBLE) END AS number
    FROM requests CROSS JOIN required LEFT JOIN given USING (request_id, field)
)
SELECT request_id, merchant_id, sent_at, received_at, well_formed, field, place,
    CASE WHEN isfinite(number) THEN number END AS value,
    CASE
        WHEN NOT well_formed THEN NULL
        WHEN coalesce(token, 'null') = 'null' THEN 'missing'
        WHEN number IS NULL OR NOT isfinite(number) THEN 'not_number'
        WHEN field = 'Amount' AND number < 0 THEN 'negative'
    END AS reason
FROM typed
