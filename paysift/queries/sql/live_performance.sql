-- uses: request_answers, merge_outcomes
SELECT *, $metrics
FROM (
    SELECT received_on, count(*) AS n_scored, count(*) - count(class_label) AS n_pending, $cells
    FROM (SELECT *, is_fraud AS flagged FROM request_answers WHERE age = 1)
    LEFT JOIN merge_outcomes USING (request_id)
    GROUP BY received_on
)
