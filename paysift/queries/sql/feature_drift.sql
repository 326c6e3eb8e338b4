-- uses: feature_values, valid_requests
WITH
deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM feature_values GROUP BY feature)
),
counts AS (
    SELECT feature, received_on, len([edge FOR edge IN edges IF edge < value]) AS bin, count(*) AS n
    FROM (
        SELECT received_on, unnest($feature_names) AS feature, unnest([$features]) AS value
        FROM valid_requests
        UNION ALL
        SELECT NULL, feature, value FROM feature_values
    )
    JOIN deciles USING (feature)
    GROUP BY ALL
),
shares AS (
    SELECT bins.*, sum(n) OVER (PARTITION BY bins.feature, bins.received_on) AS total,
        (coalesce(n, 0) + 0.5e0) / (total + 0.5e0 * n_bins) AS share
    FROM (
        SELECT feature, received_on, len(edges) + 1 AS n_bins, unnest(range(len(edges) + 1)) AS bin
        FROM deciles, (SELECT DISTINCT received_on FROM counts)
    ) bins
    LEFT JOIN counts ON bins.feature = counts.feature AND bins.bin = counts.bin
        AND bins.received_on IS NOT DISTINCT FROM counts.received_on
)
SELECT feature, a.received_on, a.total::BIGINT AS n_requests,
    sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (feature, bin)
WHERE a.received_on IS NOT NULL AND b.received_on IS NULL
GROUP BY ALL
