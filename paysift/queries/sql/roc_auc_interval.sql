-- uses: roc_auc
WITH placements AS (
    -- A row's mid-rank among all rows, less that within its class, counts the others below it.
    SELECT model_name, class_label,
        (rank() OVER (PARTITION BY model_name ORDER BY probability)
            + count(*) OVER (PARTITION BY model_name, probability) / 2
            - rank() OVER (PARTITION BY model_name, class_label ORDER BY probability)
            - count(*) OVER (PARTITION BY model_name, class_label, probability) / 2
        ) / nullif(if(class_label = 1, n_legitimate, n_fraud), 0) AS share_below,
        roc_auc_exact
    FROM scored_rows JOIN roc_auc USING (model_name)
)
SELECT *,
    if(std_error IS NULL, NULL, greatest(0, roc_auc - 1.959963984540054 * std_error)) AS auc_low,
    if(std_error IS NULL, NULL, least(1, roc_auc + 1.959963984540054 * std_error)) AS auc_high
FROM (
    SELECT model_name, roc_auc_exact AS roc_auc,
        sqrt(var_samp(share_below) FILTER (class_label = 1) / sum(class_label)
            + var_samp(share_below) FILTER (class_label = 0) / sum(1 - class_label)) AS std_error
    FROM placements GROUP BY ALL
)
