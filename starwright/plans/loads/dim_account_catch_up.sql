-- Each step of the recursion is the whole dimension after one more daily load.
WITH RECURSIVE cleaned AS (
    SELECT
        landed_datetime::DATE + INTERVAL 26 HOUR AS load_time,
        replace(gl_string, '-', '00') AS account,
        coalesce(COLUMNS(['account_name', 'owner_email', 'account_type']), 'unknown'),
        coalesce(cost_center, -1) AS cost_center
    FROM account_intermediate
    WHERE gl_string IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_time, account ORDER BY source_record_id DESC) = 1
), batches AS (
    SELECT
        dense_rank() OVER (ORDER BY load_time) AS step, load_time, sha256(account) AS nk_hash, account,
        struct_pack(account_name, owner_email, hash := sha256(account_name || '|' || owner_email)) AS type1,
        struct_pack(account_type, cost_center, hash := sha256(account_type || '|' || cost_center)) AS type2
    FROM cleaned
), versions (step, is_real, nk_hash, gl_string, type1, type2, started, ended, is_current) AS (
    SELECT
        1::BIGINT, account_key <> -1, nk_hash, gl_string,
        struct_pack(account_name, owner_email, hash := type1_hash),
        struct_pack(account_type, cost_center, hash := type2_hash),
        effective_start_datetime, effective_end_datetime, is_current
    FROM (SELECT 1) LEFT JOIN dim_chart_of_accounts ON true
    UNION ALL (
        WITH matched AS (
            SELECT versions.*, source, (is_current AND versions.type2.hash <> source.type2.hash) IS TRUE AS expires
            FROM versions LEFT JOIN batches AS source USING (step, nk_hash)
            WHERE versions.step <= (SELECT max(step) FROM batches)
        )
        SELECT
            step + 1, is_real, nk_hash, gl_string, if(type1.hash <> source.type1.hash, source.type1, type1), type2,
            started, if(expires, source.load_time, ended), is_current AND NOT expires
        FROM matched
        UNION ALL
        SELECT step + 1, true, nk_hash, account, type1, type2, load_time, TIMESTAMP '9999-12-31', true
        FROM (
            SELECT source.* FROM matched WHERE expires
            UNION ALL
            FROM batches SEMI JOIN matched USING (step) ANTI JOIN matched AS known USING (nk_hash)
        )
    )
)
SELECT
    gl_string, type1.account_name, type1.owner_email, type2.account_type, type2.cost_center,
    started AS effective_start_datetime, strftime(ended, '%Y-%m-%d %H:%M:%S') AS effective_end_datetime, is_current
FROM versions
WHERE is_real
QUALIFY step = max(step) OVER ()
