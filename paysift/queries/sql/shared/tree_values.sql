-- The leaf that each subject reaches in each tree.
-- uses: bundle_inputs
WITH RECURSIVE
nodes AS MATERIALIZED (
    SELECT bundle_name, unnest(classifier.nodes, recursive := true) FROM complete_bundles
),
inputs AS MATERIALIZED (
    SELECT bundle_name, id, unnest(range(30)) AS feature_no, unnest(x) AS value FROM bundle_inputs
),
walk AS (
    SELECT id, nodes.* FROM bundle_inputs JOIN nodes USING (bundle_name) WHERE node_no = 0
    UNION ALL
    SELECT id, nodes.*
    FROM (
        SELECT bundle_name, id, tree_no, if(value <= cut, left_no, right_no) AS node_no
        FROM walk JOIN inputs USING (bundle_name, id, feature_no)
        WHERE leaf IS NULL
    )
    JOIN nodes USING (bundle_name, tree_no, node_no)
)
SELECT bundle_name, id, tree_no, leaf FROM walk WHERE leaf IS NOT NULL
