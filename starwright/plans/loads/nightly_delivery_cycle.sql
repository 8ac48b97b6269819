-- Every column but gl_entry_key and account_key, whose new values are open.
WITH usable AS (
    SELECT
        journal_no, line_no, posted_datetime, amount, source_record_id,
        coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string,
        coalesce(payee_no, 'UNKNOWN') AS payee_no,
        least(greatest(landed_datetime::DATE, DATE '2025-06-28'), DATE '2025-06-30') + INTERVAL 26 HOURS AS night
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
), applied AS (
    SELECT DISTINCT
        * EXCLUDE (source_record_id),
        sha256(journal_no || '|' || line_no) AS nk_hash,
        sha256(concat_ws('|', gl_string, payee_no, date_trunc('second', posted_datetime), amount)) AS update_hash
    FROM usable
    QUALIFY source_record_id = max(source_record_id) OVER (PARTITION BY journal_no, line_no ORDER BY night)
), first_states AS (
    SELECT * EXCLUDE (account_key) FROM fact_gl_entry
    UNION ALL BY NAME
    SELECT * EXCLUDE (night), night AS last_updated_datetime, night AS load_datetime
    FROM applied ANTI JOIN fact_gl_entry USING (nk_hash)
    QUALIFY night = min(night) OVER (PARTITION BY nk_hash)
), states AS (
    SELECT *, TIMESTAMP '-infinity' AS night FROM first_states
    UNION ALL BY NAME
    SELECT
        gl_entry_key, first_states.journal_no, first_states.line_no, load_datetime, night AS last_updated_datetime,
        applied.* EXCLUDE (journal_no, line_no)
    FROM first_states JOIN applied ON applied.nk_hash = first_states.nk_hash
), changes AS (
    FROM states
    QUALIFY update_hash IS DISTINCT FROM lag(update_hash) OVER (PARTITION BY nk_hash, gl_entry_key ORDER BY night)
)
SELECT
    journal_no, line_no, gl_string, payee_no, posted_datetime, amount,
    update_hash, nk_hash, last_updated_datetime, load_datetime
FROM changes
QUALIFY night = max(night) OVER (PARTITION BY nk_hash, gl_entry_key)
