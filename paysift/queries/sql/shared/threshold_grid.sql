-- 0.10, 0.11, ... 0.89.
SELECT range / 100 AS threshold FROM range(10, 90)
