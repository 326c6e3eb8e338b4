-- uses: scored_rows
SELECT model_name, probability AS cutoff,
    (sum(sum(class_label)) OVER down_to)::BIGINT AS tp,
    (sum(sum(1 - class_label)) OVER down_to)::BIGINT AS fp,
    tp / (tp + fp) AS precision,
    tp / nullif(sum(sum(class_label)) OVER model, 0) AS recall,
    fp / nullif(sum(sum(1 - class_label)) OVER model, 0) AS false_positive_rate
FROM scored_rows GROUP BY model_name, probability
WINDOW down_to AS (PARTITION BY model_name ORDER BY probability DESC), model AS (PARTITION BY model_name)
