WITH copies AS (
    SELECT *, min(gl_entry_key) OVER (PARTITION BY journal_no, line_no) AS first_key FROM fact_gl_entry
)
SELECT
    journal_no, line_no, count(*) AS row_count, first_key,
    (sum(amount) FILTER (gl_entry_key <> first_key))::DECIMAL(28, 2) AS excess_amount,
    count(DISTINCT (gl_string, account_key, payee_no, posted_datetime, amount)) = 1 AS identical
FROM copies
GROUP BY ALL
HAVING count(*) > 1
