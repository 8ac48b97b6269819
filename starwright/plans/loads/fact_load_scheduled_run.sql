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
), run AS (
    SELECT
        (SELECT max(etl_audit_id) FROM etl_audit) AS run_id,
        nullif(count(*) FILTER (gl_entry_key IS NULL), 0) AS inserted,
        nullif(count(*) FILTER (stored.update_hash <> hashed.update_hash), 0) AS updated
    FROM hashed LEFT JOIN fact_gl_entry AS stored USING (nk_hash)
)
SELECT
    etl_audit_id, execution_guid,
    if(run_id IS NULL, insert_count, inserted) AS insert_count,
    if(run_id IS NULL, update_count, updated) AS update_count,
    end_time,
    if(run_id IS NULL, modified_datetime, TIMESTAMP '2025-07-01 02:00:00') AS modified_datetime
FROM etl_audit LEFT JOIN run ON run_id = etl_audit_id
