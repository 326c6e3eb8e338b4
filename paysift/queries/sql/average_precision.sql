-- uses: score_curves
WITH
areas AS (
    SELECT model_name, count(*) FILTER (class_label = 1) AS n_fraud,
        avg(precision) FILTER (class_label = 1) AS average_precision
    FROM (SELECT *, probability AS cutoff FROM scored_rows) JOIN score_curves USING (model_name, cutoff)
    GROUP BY model_name
),
best AS (
    SELECT model_name, 2 * tp / (tp + fp + n_fraud) AS max_f1, cutoff AS max_f1_cutoff
    FROM score_curves JOIN areas USING (model_name) WHERE n_fraud > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY max_f1 DESC, cutoff) = 1
)
SELECT * FROM areas LEFT JOIN best USING (model_name)
