-- uses: feature_values
WITH ranked AS (
    SELECT feature, corr(value, class_label) AS correlation,
        row_number() OVER (ORDER BY correlation, feature)::INTEGER AS position,
        count(*) OVER () AS n_ranked
    FROM feature_values GROUP BY feature
    HAVING min(value) < max(value) AND min(class_label) < max(class_label)
)
SELECT feature, correlation, position,
    coalesce(position <= 5, false) AS top_negative,
    coalesce(position > n_ranked - 5, false) AS top_positive
FROM (SELECT unnest($feature_names) AS feature) LEFT JOIN ranked USING (feature)
