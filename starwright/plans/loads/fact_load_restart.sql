WITH lines AS (
    SELECT
        journal_no, line_no, posted_datetime, amount,
        coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string,
        coalesce(payee_no, 'UNKNOWN') AS payee_no
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_no, line_no ORDER BY source_record_id DESC) = 1
), hashed AS (
    SELECT
        *,
        sha256(journal_no || '|' || line_no) AS nk_hash,
        sha256(concat_ws('|', gl_string, payee_no, date_trunc('second', posted_datetime), amount)) AS update_hash
    FROM lines
), loaded AS (
    SELECT
        nullif(count(*) FILTER (gl_entry_key IS NULL), 0) AS insert_count,
        nullif(count(*) FILTER (stored.update_hash <> hashed.update_hash), 0) AS update_count,
        count(*) AS fact_rows,
        sum(if(stored.update_hash = hashed.update_hash, stored.amount, coalesce(hashed.amount, stored.amount))) AS total
    FROM hashed FULL JOIN fact_gl_entry AS stored USING (nk_hash)
), attempts AS (
    SELECT 1 AS attempt, count(*) AS fact_rows, sum(amount) AS total FROM fact_gl_entry
    UNION ALL BY NAME
    SELECT 2 AS attempt, * FROM loaded
    UNION ALL BY NAME
    SELECT 3 AS attempt, fact_rows, total FROM loaded
)
SELECT attempt, insert_count, update_count, fact_rows, coalesce(total, 0)::DECIMAL(28, 2) AS fact_amount FROM attempts
