-- uses: scored_rows, threshold_grid
SELECT *, $metrics
FROM (
    SELECT model_name, threshold, $cells
    FROM (SELECT *, probability >= threshold AS flagged FROM scored_rows, threshold_grid)
    GROUP BY model_name, threshold
)
