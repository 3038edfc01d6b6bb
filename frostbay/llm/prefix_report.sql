-- The trie of the `talks` that the enclosing query defines: each conv_id with its list of turns.
WITH members AS (
    SELECT conv_id, depth, turns[:depth] AS path, depth = len(turns) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM talks)
), nodes AS (
    SELECT path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * coalesce(strlen(path[-1].text), 0) AS saved,
        coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '') AS ending
    FROM members GROUP BY path, depth
), counted AS MATERIALIZED (
    SELECT nodes.*, coalesce(n_children, 0) AS n_children
    FROM nodes LEFT JOIN (
        SELECT path[:depth - 1] AS path, count(*) AS n_children
        FROM nodes WHERE depth > 0 GROUP BY 1
    ) USING (path)
), subtrees AS (
    SELECT path[:top] AS path, count(*) FILTER (n_children = 0) AS n_leaves,
        sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM counted) GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, node.n_children,
    n_leaves, saved_tokens, sha256(node.ending) AS ends_sha256
FROM counted node JOIN subtrees USING (path)
LEFT JOIN counted parent ON parent.path = if(node.depth > 0, node.path[:node.depth - 1], NULL)
