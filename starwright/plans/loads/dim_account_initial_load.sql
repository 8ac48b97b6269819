WITH cleaned AS (
    SELECT
        replace(gl_string, '-', '00') AS account,
        coalesce(COLUMNS(['account_name', 'owner_email', 'account_type']), 'unknown'),
        coalesce(cost_center, -1) AS cost_center
    FROM stg_account
    WHERE gl_string <> 'unknown'
    QUALIFY gl_string = min(gl_string) OVER (PARTITION BY account)
), members AS (
    SELECT row_number() OVER (ORDER BY sha256(sha256(account))) AS account_key, * FROM cleaned
    UNION ALL
    SELECT -1, 'unknown', 'unknown', 'unknown', 'unknown', -1
)
SELECT
    account_key, account AS gl_string, account_name, owner_email, account_type, cost_center,
    sha256(account_name || '|' || owner_email) AS type1_hash,
    sha256(account_type || '|' || cost_center) AS type2_hash,
    TIMESTAMP '2025-07-01 02:00:00' AS effective_start_datetime,
    '9999-12-31 00:00:00' AS effective_end_datetime,
    true AS is_current,
    sha256(account) AS nk_hash,
    effective_start_datetime AS last_updated_datetime,
    effective_start_datetime AS load_datetime
FROM members
