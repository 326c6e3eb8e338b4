-- uses: hourly_payments
SELECT feature, count(value) AS n_values,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS center,
    quantile_cont(value, 0.75) AS q3,
    if(q3 = q1, 1, q3 - q1) AS scale
FROM (SELECT unnest(['amount', 'hour']) AS feature)
LEFT JOIN (
    FROM (SELECT unnest(['amount', 'hour']) AS feature, unnest([amount, hour]) AS value FROM hourly_payments)
    WHERE isfinite(value)
) USING (feature)
GROUP BY feature
