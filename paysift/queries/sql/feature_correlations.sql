-- uses: usable_payments
WITH pairs AS (SELECT a, b FROM range(1, 31) one(a) JOIN range(1, 31) other(b) ON a < b)
SELECT $feature_names[a] AS feature_a, $feature_names[b] AS feature_b, count(x) AS n_rows,
    CASE WHEN min(x[a]) < max(x[a]) AND min(x[b]) < max(x[b]) THEN corr(x[a], x[b]) END AS correlation
FROM pairs LEFT JOIN (SELECT [$features] AS x FROM usable_payments) ON true
GROUP BY a, b
