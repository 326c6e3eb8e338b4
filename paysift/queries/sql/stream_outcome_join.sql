-- uses: request_answers
SELECT DISTINCT report_id, request_id, received_at, reported_at, is_fraud, class_label,
    if(is_fraud = (class_label = 1), 't', 'f') || if(is_fraud, 'p', 'n') AS verdict
FROM outcome_reports JOIN request_answers USING (request_id)
WHERE age = 1 AND class_label IN (0, 1)
    AND reported_at BETWEEN received_at AND received_at + INTERVAL 7 DAY
