WITH hashes (table_name, row_key, hash_column, stored_hash, covered) AS (
    SELECT 'dim_chart_of_accounts', account_key, 'nk_hash', nk_hash, gl_string FROM dim_chart_of_accounts
    UNION ALL
    SELECT 'dim_chart_of_accounts', account_key, 'type1_hash', type1_hash, account_name || '|' || owner_email
    FROM dim_chart_of_accounts
    UNION ALL
    SELECT 'dim_chart_of_accounts', account_key, 'type2_hash', type2_hash, account_type || '|' || cost_center
    FROM dim_chart_of_accounts
    UNION ALL
    SELECT 'fact_gl_entry', gl_entry_key, 'nk_hash', nk_hash, journal_no || '|' || line_no FROM fact_gl_entry
    UNION ALL
    SELECT
        'fact_gl_entry', gl_entry_key, 'update_hash', update_hash,
        concat_ws('|', gl_string, payee_no, strftime(posted_datetime, '%Y-%m-%d %H:%M:%S'), amount)
    FROM fact_gl_entry
)
SELECT table_name, row_key, hash_column, stored_hash, sha256(covered) AS expected_hash
FROM hashes
WHERE stored_hash <> expected_hash
