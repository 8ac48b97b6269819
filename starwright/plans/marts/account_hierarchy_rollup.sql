WITH RECURSIVE subtrees (gl_string, member) AS (
    SELECT gl_string, gl_string FROM stg_account
    UNION
    SELECT subtrees.gl_string, child.gl_string FROM subtrees JOIN stg_account AS child ON parent_gl_string = member
), postings AS (
    SELECT gl_string AS account, count(*) AS lines, sum(amount) AS amount FROM fact_gl_entry GROUP BY gl_string
)
SELECT
    gl_string,
    count(*) - 1 AS descendants,
    coalesce(sum(amount) FILTER (member = gl_string), 0)::DECIMAL(28, 2) AS own_amount,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(lines), 0)::BIGINT AS total_lines
FROM subtrees LEFT JOIN postings ON account = replace(member, '-', '00')
GROUP BY gl_string
