WITH
names AS (SELECT unnest(['time_s'] || $feature_names[:29] || ['class_label']) AS column_name),
cells AS (
    SELECT unnest(['time_s'] || $feature_names[:29] || ['class_label']) AS column_name,
        unnest([time_s, $components, amount, class_label]) AS value, txn_id
    FROM card_transactions
)
SELECT column_name,
    count(txn_id) - count(value) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (isfinite(value)) AS n_finite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_samp(value) FILTER (isfinite(value)) AS std_dev
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
