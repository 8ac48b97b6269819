-- Walks down from every account that ends a chain. Those never reached hang on a cycle.
WITH RECURSIVE chains (gl_string, status, root_gl_string, depth, path) AS (
    SELECT gl_string, if(parent_gl_string IS NULL, 'ok', 'dangling'), gl_string, 0, gl_string
    FROM stg_account AS account ANTI JOIN stg_account AS parent ON parent.gl_string = account.parent_gl_string
    UNION ALL
    SELECT child.gl_string, status, root_gl_string, depth + 1, path || '>' || child.gl_string
    FROM chains JOIN stg_account AS child ON child.parent_gl_string = chains.gl_string
)
SELECT
    gl_string, coalesce(status, 'cycle') AS status, root_gl_string, depth, path,
    (gl_string IN (SELECT parent_gl_string FROM stg_account)) IS NOT TRUE AS is_leaf
FROM stg_account LEFT JOIN chains USING (gl_string)
