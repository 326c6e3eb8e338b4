-- uses: request_answers
SELECT shadow.bundle_name AS shadow_bundle, live.risk_level AS live_level,
    shadow.risk_level AS shadow_level, count(*) AS n_requests,
    count(*) FILTER (live.is_fraud AND shadow.is_fraud) AS both_flag,
    count(*) FILTER (live.is_fraud AND NOT shadow.is_fraud) AS only_live_flags,
    count(*) FILTER (NOT live.is_fraud AND shadow.is_fraud) AS only_shadow_flags
FROM request_answers live JOIN request_answers shadow USING (request_id)
WHERE live.age = 1 AND shadow.age > 1
GROUP BY ALL
