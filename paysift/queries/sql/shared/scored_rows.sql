-- The held-out scores that can be evaluated.
SELECT * FROM holdout_scores
WHERE class_label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
