-- The non-blank lines of the CSV exports, split into unquoted fields.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1) AS raw
    FROM csv_lines WHERE trim(line_text, ' ') <> ''
)
SELECT file_name, line_no,
    [regexp_replace(field, '\A"(.*)"( *)\z', '\1\2') FOR field IN raw] AS fields,
    list_bool_or([
        field LIKE '"%' AND NOT regexp_full_match(field, '"([^"]|"")*"([^"].*)?') FOR field IN raw
    ]) AS open_quote,
    ['Time'] || ['V' || n FOR n IN range(1, 29)] || ['Amount', 'Class'] AS required
FROM split
