SELECT request_id, report_id, reported_at, class_label,
    min(reported_at) OVER request AS first_reported_at,
    count(DISTINCT class_label) OVER request = 2 AS disputed
FROM outcome_reports
WHERE class_label IN (0, 1)
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, report_id DESC) = 1
