-- uses: scored_rows, threshold_grid
WITH
daily AS (
    SELECT model_name, day, threshold, $cells
    FROM (
        SELECT model_name, trunc(time_s / 86400)::BIGINT AS day, threshold,
            probability >= threshold AS flagged, scored_rows.class_label
        FROM scored_rows JOIN card_transactions USING (txn_id), threshold_grid
        WHERE isfinite(time_s)
    )
    GROUP BY model_name, day, threshold
),
tuned AS (
    SELECT model_name, day, threshold AS chosen
    FROM (
        SELECT model_name, today.day, threshold,
            sum(earlier.tp) AS tp, sum(earlier.fp) AS fp, sum(earlier.fn) AS fn
        FROM daily today JOIN daily earlier USING (model_name, threshold)
        WHERE earlier.day < today.day
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY model_name, day ORDER BY $f1 DESC, threshold) = 1
)
SELECT daily.*, $f1 AS f1
FROM daily LEFT JOIN tuned USING (model_name, day)
WHERE threshold = coalesce(chosen, 0.5e0)
