-- uses: binary_metrics
WITH
classes AS (
    SELECT model_name, line, hits,
        coalesce(hits / nullif(hits + false_alarms, 0), 0) AS precision,
        coalesce(hits / nullif(hits + misses, 0), 0) AS recall,
        coalesce(2 * hits / nullif(2 * hits + false_alarms + misses, 0), 0) AS f1,
        hits + misses AS support
    FROM (
        SELECT model_name, unnest(['Legitimate', 'Fraud']) AS line, unnest([tn, tp]) AS hits,
            unnest([fn, fp]) AS false_alarms, unnest([fp, fn]) AS misses
        FROM binary_metrics
    )
),
lines AS (
    SELECT * EXCLUDE (hits) FROM classes
    UNION ALL
    SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
        weighted_avg(f1, support), sum(support)
    FROM classes GROUP BY model_name
)
SELECT model_name, line,
    round_even(round(1e4 * precision, 8), 0) / 1e4 AS precision,
    round_even(round(1e4 * recall, 8), 0) / 1e4 AS recall,
    round_even(round(1e4 * f1, 8), 0) / 1e4 AS f1,
    support::BIGINT AS support
FROM lines
