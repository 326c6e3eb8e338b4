-- uses: usable_payments
WITH
sides AS (
    SELECT *, if(txn_id IN (SELECT txn_id FROM holdout_scores), 'test', 'train') AS split
    FROM usable_payments
),
quartiles AS (
    SELECT quantile_cont(amount, [0.25, 0.5, 0.75]) AS a, quantile_cont(hour, [0.25, 0.5, 0.75]) AS h
    FROM sides WHERE split = 'train'
)
SELECT split, $components,
    (amount - a[2]) / if(a[3] = a[1], 1, a[3] - a[1]) AS amount,
    (hour - h[2]) / if(h[3] = h[1], 1, h[3] - h[1]) AS hour,
    class_label
FROM sides, quartiles
