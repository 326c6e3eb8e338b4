-- uses: usable_payments
SELECT dimension, bucket, count(*) AS total_transactions,
    count(*) FILTER (class_label = 1) AS fraud_count,
    count(*) FILTER (class_label = 0) AS legitimate_count,
    round_even(1e6 * fraud_count / total_transactions, 0) / 1e4 AS fraud_rate_pct
FROM (
    SELECT class_label, unnest(['all', 'hour', 'day', 'merchant']) AS dimension,
        unnest([NULL, hour, trunc(time_s / 86400)::BIGINT, merchant_id]) AS bucket
    FROM usable_payments
)
GROUP BY dimension, bucket
