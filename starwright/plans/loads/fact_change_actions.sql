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
)
SELECT
    hashed.journal_no, hashed.line_no, gl_entry_key, if(gl_entry_key IS NULL, 'INSERT', 'UPDATE') AS action_type,
    hashed.gl_string, hashed.payee_no, hashed.posted_datetime, hashed.amount
FROM hashed LEFT JOIN fact_gl_entry AS stored USING (nk_hash)
WHERE stored.update_hash IS DISTINCT FROM hashed.update_hash
