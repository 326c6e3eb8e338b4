-- Every payment with its hour.
SELECT *,
    CASE WHEN isfinite(time_s) THEN ((trunc(time_s / 3600) % 24 + 24) % 24)::INTEGER END AS hour
FROM card_transactions
