-- uses: merge_outcomes
SELECT class_label,
    greatest(0, (epoch_us(reported_at) - epoch_us(received_at)) // 86400000000) AS delay_days,
    count(*) AS n_outcomes,
    sum(n_outcomes) OVER (PARTITION BY class_label ORDER BY delay_days)
        / sum(n_outcomes) OVER (PARTITION BY class_label) AS share_known
FROM merge_outcomes
JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
GROUP BY class_label, delay_days
