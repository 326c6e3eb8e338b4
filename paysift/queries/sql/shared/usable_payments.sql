-- The labelled payments whose inputs are all finite.
-- uses: scorable_payments
SELECT * FROM scorable_payments WHERE class_label IN (0, 1)
