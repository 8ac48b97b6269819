WITH parents AS (
    SELECT replace(gl_string, '-', '00') AS account, replace(parent_gl_string, '-', '00') AS parent
    FROM stg_account
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY gl_string) = 1
), widened AS (
    SELECT
        account_key, gl_string, account_type, cost_center,
        coalesce(parent, 'unknown') AS parent_gl_string,
        sha256(concat_ws('|', account_type, cost_center, parent_gl_string)) AS type2_hash,
        effective_start_datetime, is_current, nk_hash
    FROM dim_chart_of_accounts LEFT JOIN parents ON account = gl_string
    WHERE account_key <> -1
), cleaned AS (
    SELECT
        replace(gl_string, '-', '00') AS account,
        coalesce(account_type, 'unknown') AS account_type,
        coalesce(cost_center, -1) AS cost_center,
        coalesce(replace(parent_gl_string, '-', '00'), 'unknown') AS parent_gl_string
    FROM account_intermediate
    WHERE gl_string IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY source_record_id DESC) = 1
), source AS (
    SELECT
        * RENAME (account AS gl_string),
        sha256(account) AS nk_hash,
        sha256(concat_ws('|', account_type, cost_center, parent_gl_string)) AS type2_hash
    FROM cleaned
), expiring AS (
    SELECT account_key AS expired_key, source.*
    FROM widened JOIN source USING (nk_hash)
    WHERE is_current AND widened.type2_hash <> source.type2_hash
), added AS (
    FROM expiring UNION ALL BY NAME FROM source ANTI JOIN widened USING (nk_hash)
)
SELECT * EXCLUDE (nk_hash) REPLACE (is_current AND account_key NOT IN (SELECT expired_key FROM expiring) AS is_current)
FROM widened
UNION ALL BY NAME
SELECT
    (SELECT greatest(max(account_key), 0) FROM widened)
    + row_number() OVER (ORDER BY sha256(concat_ws('|', nk_hash, expired_key))) AS account_key,
    * EXCLUDE (expired_key, nk_hash),
    TIMESTAMP '2025-07-01 02:00:00' AS effective_start_datetime,
    true AS is_current
FROM added
