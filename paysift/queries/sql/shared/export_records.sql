-- The data lines of the CSV exports, with their 31 values in the required order.
-- uses: export_fields
WITH
headers AS (SELECT file_name, fields AS header FROM export_fields WHERE line_no = 1),
bound AS (
    SELECT *,
        [nullif(nullif(trim(fields[list_position(header, name)], ' '), ''), 'NaN') FOR name IN required] AS texts,
        [try_cast(text AS DOUBLE) FOR text IN texts] AS numbers
    FROM export_fields LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
)
SELECT file_name, line_no, numbers,
    coalesce(
        list_sort([name FOR name IN header IF list_contains(required, name)]) = list_sort(required)
        AND NOT open_quote
        AND len(fields) = len(header)
        AND list_bool_and([
            text IS NULL OR (
                regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
            ) FOR text IN texts
        ])
        AND coalesce(numbers[31] IN (0, 1), true),
        false
    ) AS accepted
FROM bound
