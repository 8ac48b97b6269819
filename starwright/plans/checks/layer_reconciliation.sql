WITH layers (in_staging, gl_string, attributes) AS (
    SELECT true, replace(gl_string, '-', '00'), concat_ws(
        '|', coalesce(account_name, 'unknown'), coalesce(owner_email, 'unknown'),
        coalesce(account_type, 'unknown'), coalesce(cost_center, -1)
    )
    FROM stg_account
    UNION ALL
    SELECT false, gl_string, concat_ws('|', account_name, owner_email, account_type, cost_center)
    FROM dim_chart_of_accounts
    WHERE is_current AND account_key <> -1
), numbered AS (
    SELECT *, ('0x' || left(sha256(gl_string || '|' || attributes), 15))::BIGINT AS number FROM layers
)
SELECT
    left(gl_string, 8) AS account_range,
    count(*) FILTER (in_staging) AS staging_rows,
    count(*) FILTER (NOT in_staging) AS core_rows,
    sum(if(in_staging, number, 0))::DECIMAL(38, 0) AS staging_digest,
    sum(if(in_staging, 0, number))::DECIMAL(38, 0) AS core_digest,
    staging_rows = core_rows AND staging_digest = core_digest AS agrees
FROM numbered
GROUP BY account_range
