-- uses: scored_rows
SELECT *, $metrics
FROM (
    SELECT model_name, $cells
    FROM (SELECT *, probability > 0.5e0 AS flagged FROM scored_rows)
    GROUP BY model_name
)
