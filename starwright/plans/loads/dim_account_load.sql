-- The load step by step: overwrite, expire, then insert.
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
), overwritten AS (
    SELECT stored.* REPLACE (
        coalesce(source.account_name, stored.account_name) AS account_name,
        coalesce(source.owner_email, stored.owner_email) AS owner_email,
        coalesce(source.type1_hash, stored.type1_hash) AS type1_hash,
        if(source.nk_hash IS NULL, last_updated_datetime, TIMESTAMP '2025-07-01 02:00:00') AS last_updated_datetime
    )
    FROM dim_chart_of_accounts AS stored
    LEFT JOIN source ON source.nk_hash = stored.nk_hash AND source.type1_hash <> stored.type1_hash
), expiring AS (
    SELECT stored.account_key AS expired_key, source.*
    FROM overwritten AS stored JOIN source USING (nk_hash)
    WHERE is_current AND stored.type2_hash <> source.type2_hash
), added AS (
    FROM expiring UNION ALL BY NAME FROM source ANTI JOIN overwritten USING (nk_hash)
), loaded AS (
    FROM overwritten ANTI JOIN expiring ON expired_key = account_key
    UNION ALL BY NAME
    SELECT * REPLACE (
        TIMESTAMP '2025-07-01 02:00:00' AS effective_end_datetime,
        false AS is_current,
        TIMESTAMP '2025-07-01 02:00:00' AS last_updated_datetime
    )
    FROM overwritten SEMI JOIN expiring ON expired_key = account_key
    UNION ALL BY NAME
    SELECT
        (SELECT greatest(max(account_key), 0) FROM overwritten)
        + row_number() OVER (ORDER BY sha256(concat_ws('|', nk_hash, expired_key))) AS account_key,
        * EXCLUDE (expired_key),
        TIMESTAMP '2025-07-01 02:00:00' AS effective_start_datetime,
        TIMESTAMP '9999-12-31' AS effective_end_datetime,
        true AS is_current,
        effective_start_datetime AS last_updated_datetime,
        effective_start_datetime AS load_datetime
    FROM added
)
SELECT * REPLACE (strftime(effective_end_datetime, '%Y-%m-%d %H:%M:%S') AS effective_end_datetime)
FROM loaded
WHERE account_key <> -1
