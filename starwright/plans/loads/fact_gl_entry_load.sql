-- Every column but gl_entry_key: which new line gets which key is open.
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
), source AS (
    SELECT hashed.*, coalesce(max(account_key), -1) AS account_key
    FROM hashed LEFT JOIN dim_chart_of_accounts AS account ON account.gl_string = hashed.gl_string
        AND effective_start_datetime <= posted_datetime AND posted_datetime < effective_end_datetime
    GROUP BY ALL
), updated AS (
    SELECT stored.* REPLACE (
        source.gl_string AS gl_string, source.account_key AS account_key, source.payee_no AS payee_no,
        source.posted_datetime AS posted_datetime, source.amount AS amount, source.update_hash AS update_hash,
        TIMESTAMP '2025-07-01 02:00:00' AS last_updated_datetime
    )
    FROM fact_gl_entry AS stored JOIN source ON source.nk_hash = stored.nk_hash
    WHERE stored.update_hash <> source.update_hash
), loaded AS (
    FROM fact_gl_entry ANTI JOIN updated USING (gl_entry_key)
    UNION ALL BY NAME
    FROM updated
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-07-01 02:00:00' AS last_updated_datetime, last_updated_datetime AS load_datetime
    FROM source ANTI JOIN fact_gl_entry USING (nk_hash)
)
SELECT * EXCLUDE (gl_entry_key) FROM loaded
