-- uses: score_batch
SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS window_start,
    count(*) AS n_requests,
    count(*) FILTER (risk_level IS NULL) AS n_rejected,
    count(*) FILTER (risk_level = 'LOW') AS n_low,
    count(*) FILTER (risk_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (risk_level = 'HIGH') AS n_high,
    count(*) FILTER (is_fraud) AS n_flagged
FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN score_batch USING (request_id)
GROUP BY ALL
