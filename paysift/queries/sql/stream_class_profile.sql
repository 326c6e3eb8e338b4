-- uses: feature_values
SELECT class_label, feature, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_dev
FROM feature_values GROUP BY ALL
