-- uses: scored_rows
SELECT model_name, band / 10 AS band_start, count(*) AS n_rows,
    count(*) FILTER (class_label = 1) AS n_fraud, avg(probability) AS mean_probability,
    n_fraud / n_rows AS fraud_rate, avg((probability - class_label) ** 2) AS brier_score
FROM scored_rows JOIN range(10) bands(band)
    ON probability >= band / 10 AND (probability < (band + 1) / 10 OR band = 9)
GROUP BY model_name, band
