-- uses: best_threshold
SELECT model_name, txn_id, $response
FROM scored_rows
JOIN (SELECT model_name, best.best_threshold AS threshold FROM best_threshold best) USING (model_name)
