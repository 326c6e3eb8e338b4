-- uses: payment_scores
WITH
ranked AS (
    SELECT bundle_name, class_label, probability,
        rank() OVER (PARTITION BY bundle_name ORDER BY probability)
            + (count(*) OVER (PARTITION BY bundle_name, probability) - 1) / 2 AS mid_rank
    FROM payment_scores
),
rules AS (
    SELECT bundle_name, unnest(['default', 'stored']) AS decision_rule,
        unnest([0.5e0, threshold]) AS threshold
    FROM complete_bundles
),
counted AS (
    SELECT bundle_name, decision_rule, threshold, $cells,
        (sum(mid_rank) FILTER (class_label = 1) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS exact_auc
    FROM (
        SELECT *, if(decision_rule = 'default', probability > threshold, probability >= threshold) AS flagged
        FROM rules LEFT JOIN ranked USING (bundle_name)
    )
    GROUP BY bundle_name, decision_rule, threshold
)
SELECT * EXCLUDE (exact_auc), $metrics, round_even(round(1e4 * exact_auc, 8), 0) / 1e4 AS roc_auc
FROM counted
