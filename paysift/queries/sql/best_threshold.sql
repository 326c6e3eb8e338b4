-- uses: threshold_sweep, binary_metrics
SELECT model_name, threshold AS best_threshold, tuned.precision, tuned.recall, tuned.f1,
    untuned.f1 AS default_f1
FROM threshold_sweep tuned JOIN binary_metrics untuned USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tuned.f1 DESC, threshold) = 1
