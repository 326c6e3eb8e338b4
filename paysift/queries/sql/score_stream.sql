-- uses: score_batch
SELECT request_id, if(is_fraud IS NULL, 'rejected', 'scored') AS status,
    is_fraud, fraud_probability, threshold_used, risk_level
FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN score_batch USING (request_id)
