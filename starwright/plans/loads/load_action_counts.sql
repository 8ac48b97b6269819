WITH cleaned AS (
    SELECT
        replace(gl_string, '-', '00') AS account,
        coalesce(COLUMNS(['account_name', 'owner_email', 'account_type']), 'unknown'),
        coalesce(cost_center, -1) AS cost_center
    FROM account_intermediate
    WHERE gl_string IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY source_record_id DESC) = 1
), source AS (
    SELECT
        * RENAME (account AS gl_string),
        sha256(account) AS nk_hash,
        sha256(account_name || '|' || owner_email) AS type1_hash,
        sha256(account_type || '|' || cost_center) AS type2_hash
    FROM cleaned
), lines AS (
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
), actions (table_name, action_type) AS (
    SELECT 'dim_chart_of_accounts', unnest(
        if(account_key IS NULL, ['INSERT'], [])
        || if(stored.type1_hash <> source.type1_hash, ['UPDATE'], [])
        || if(is_current AND stored.type2_hash <> source.type2_hash, ['UPDATE', 'INSERT'], [])
    )
    FROM source LEFT JOIN dim_chart_of_accounts AS stored USING (nk_hash)
    UNION ALL
    SELECT 'fact_gl_entry', if(gl_entry_key IS NULL, 'INSERT', 'UPDATE')
    FROM hashed LEFT JOIN fact_gl_entry AS stored USING (nk_hash)
    WHERE stored.update_hash IS DISTINCT FROM hashed.update_hash
)
SELECT table_name, action_type, count(*) AS row_count FROM actions GROUP BY ALL
