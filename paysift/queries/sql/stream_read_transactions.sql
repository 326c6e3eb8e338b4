-- uses: export_records
SELECT file_name,
    count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (accepted AND list_count(numbers) = 31) AS n_usable,
    count(*) FILTER (accepted AND list_count(numbers) = 31 AND numbers[31] = 1) AS n_fraud
FROM export_records GROUP BY file_name
