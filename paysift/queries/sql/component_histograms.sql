-- uses: feature_values
SELECT feature, floor(2 * value) / 2 + 0 AS bin_start,
    count(*) FILTER (class_label = 1) AS n_fraud,
    count(*) FILTER (class_label = 0) AS n_legitimate,
    n_fraud / nullif(sum(n_fraud) OVER (PARTITION BY feature), 0) AS fraud_share,
    n_legitimate / nullif(sum(n_legitimate) OVER (PARTITION BY feature), 0) AS legitimate_share
FROM feature_values WHERE feature LIKE 'v%'
GROUP BY feature, bin_start
