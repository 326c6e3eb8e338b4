-- uses: feature_values
WITH ranked AS (
    SELECT feature, class_label,
        rank() OVER up_to + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank,
        sum(class_label) OVER up_to / nullif(sum(class_label) OVER whole, 0)
            - sum(1 - class_label) OVER up_to / nullif(sum(1 - class_label) OVER whole, 0) AS gap
    FROM feature_values
    WINDOW up_to AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT feature,
    (avg(mid_rank) FILTER (class_label = 1) - (sum(class_label) + 1) / 2) / nullif(sum(1 - class_label), 0) AS auc,
    max(abs(gap)) AS ks
FROM (SELECT unnest($feature_names) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
