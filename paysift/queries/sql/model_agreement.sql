-- uses: scored_rows
WITH marked AS (SELECT *, (probability > 0.5e0) = (class_label = 1) AS ok FROM scored_rows)
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.ok AND b.ok) AS both_right,
    count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
    count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
    count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM marked a JOIN marked b ON a.txn_id = b.txn_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
