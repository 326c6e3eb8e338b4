-- uses: usable_payments
WITH
quartiles AS (
    SELECT quantile_cont(amount, [0.25, 0.5, 0.75]) AS a, quantile_cont(hour, [0.25, 0.5, 0.75]) AS h,
        if(2 * sum(class_label) <= count(*), 1, 0) AS minority
    FROM usable_payments
),
points AS (
    SELECT txn_id,
        [$components,
         (amount - a[2]) / if(a[3] = a[1], 1, a[3] - a[1]),
         (hour - h[2]) / if(h[3] = h[1], 1, h[3] - h[1])] AS point
    FROM usable_payments JOIN quartiles ON class_label = minority
),
pairs AS (
    SELECT base.txn_id, other.txn_id AS neighbor_id, list_distance(base.point, other.point) AS distance
    FROM points base JOIN points other ON base.txn_id <> other.txn_id
)
SELECT txn_id,
    row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id)::INTEGER AS neighbor_rank,
    neighbor_id, distance
FROM pairs QUALIFY neighbor_rank <= 5
