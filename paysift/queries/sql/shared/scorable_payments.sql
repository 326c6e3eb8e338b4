-- The payments whose inputs are all finite.
-- uses: hourly_payments
SELECT * FROM hourly_payments
WHERE len(list_filter([time_s, $components, amount], lambda x: isfinite(x))) = 30
