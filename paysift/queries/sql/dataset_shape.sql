-- uses: export_fields
SELECT file_name,
    count(*) FILTER (line_no <> 1) AS n_rows,
    coalesce(max(len(fields)) FILTER (line_no = 1), 0)::INTEGER AS n_columns,
    coalesce(array_to_string(list_filter(
        ['Time'] || ['V' || n FOR n IN range(1, 29)] || ['Amount', 'Class'],
        lambda name: NOT list_contains(coalesce(any_value(fields) FILTER (line_no = 1), []), name)
    ), ','), '') AS missing_columns
FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN export_fields USING (file_name)
GROUP BY file_name
