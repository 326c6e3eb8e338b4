-- uses: request_answers
SELECT received_on,
    row_number() OVER (PARTITION BY received_on ORDER BY fraud_probability DESC, request_id)::INTEGER AS position,
    request_id, amount, fraud_probability, is_fraud, risk_level
FROM request_answers WHERE age = 1
QUALIFY position <= 50
