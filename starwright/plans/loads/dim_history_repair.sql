WITH mended AS (
    SELECT
        account_key, gl_string,
        last_value(account_name) OVER whole AS account_name,
        last_value(owner_email) OVER whole AS owner_email,
        account_type, cost_center, effective_start_datetime, effective_end_datetime, load_datetime,
        lead(effective_start_datetime) OVER history AS next_start,
        bool_or(is_current) OVER whole OR effective_end_datetime = '9999-12-31' AS is_live
    FROM dim_chart_of_accounts
    WHERE account_key <> -1
    WINDOW history AS (PARTITION BY gl_string ORDER BY effective_start_datetime, effective_end_datetime, account_key),
        whole AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), changed AS (
    SELECT
        account_key, gl_string, account_name, owner_email, account_type, cost_center,
        sha256(account_name || '|' || owner_email) AS type1_hash,
        sha256(account_type || '|' || cost_center) AS type2_hash,
        effective_start_datetime,
        coalesce(next_start, if(is_live, TIMESTAMP '9999-12-31', effective_end_datetime)) AS effective_end_datetime,
        is_live AND next_start IS NULL AS is_current,
        sha256(gl_string) AS nk_hash,
        load_datetime
    FROM mended
    EXCEPT
    SELECT
        account_key, gl_string, account_name, owner_email, account_type, cost_center, type1_hash, type2_hash,
        effective_start_datetime, effective_end_datetime, is_current, nk_hash, load_datetime
    FROM dim_chart_of_accounts
)
SELECT
    * EXCLUDE (load_datetime) REPLACE (strftime(effective_end_datetime, '%Y-%m-%d %H:%M:%S') AS effective_end_datetime),
    TIMESTAMP '2025-07-01 02:00:00' AS last_updated_datetime,
    load_datetime
FROM changed
