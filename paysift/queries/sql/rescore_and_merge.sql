-- uses: request_answers
WITH
dated AS (
    SELECT *, (SELECT max(received_at)::DATE FROM score_requests) - received_on AS days_ago
    FROM request_answers
),
stored AS (FROM dated WHERE days_ago > 0 AND age = (SELECT least(2, max(age)) FROM complete_bundles)),
fresh AS (FROM dated WHERE days_ago < 7 AND age = 1)
SELECT request_id, bundle_name, is_fraud, fraud_probability, threshold_used, risk_level,
    'kept' AS last_action, false AS flag_changed
FROM stored ANTI JOIN fresh USING (request_id)
UNION ALL
SELECT request_id, fresh.bundle_name, fresh.is_fraud, fresh.fraud_probability, fresh.threshold_used,
    fresh.risk_level, if(stored.is_fraud IS NULL, 'inserted', 'updated'),
    coalesce(stored.is_fraud <> fresh.is_fraud, false)
FROM fresh LEFT JOIN stored USING (request_id)
