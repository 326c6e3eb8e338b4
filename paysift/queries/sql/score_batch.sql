-- uses: request_answers
SELECT request_id, is_fraud, fraud_probability, threshold_used, risk_level
FROM request_answers WHERE age = 1
