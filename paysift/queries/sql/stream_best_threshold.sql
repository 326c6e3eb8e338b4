-- uses: best_threshold
SELECT model_name, count(*) AS n_rows, count(*) FILTER (class_label = 1) AS n_fraud,
    best.best_threshold, precision, recall, f1
FROM scored_rows JOIN best_threshold best USING (model_name)
GROUP BY ALL
