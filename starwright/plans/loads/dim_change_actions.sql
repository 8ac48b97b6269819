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
), matched AS (
    SELECT
        source.gl_string, account_key,
        stored.type1_hash <> source.type1_hash AS is_overwritten,
        is_current AND stored.type2_hash <> source.type2_hash AS expires
    FROM source LEFT JOIN dim_chart_of_accounts AS stored USING (nk_hash)
)
SELECT gl_string, account_key, 'new_member' AS reason, 'INSERT' AS action_type FROM matched WHERE account_key IS NULL
UNION ALL
SELECT gl_string, account_key, 'type1_overwrite', 'UPDATE' FROM matched WHERE is_overwritten
UNION ALL
SELECT gl_string, account_key, 'type2_expire', 'UPDATE' FROM matched WHERE expires
UNION ALL
SELECT gl_string, account_key, 'type2_version', 'INSERT' FROM matched WHERE expires
