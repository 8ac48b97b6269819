WITH versions AS (
    SELECT
        *,
        max(effective_end_datetime) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
        last([account_name, owner_email]) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS newest
    FROM dim_chart_of_accounts
    WINDOW history AS (PARTITION BY gl_string ORDER BY effective_start_datetime, effective_end_datetime, account_key)
)
SELECT account_key, 'gap' AS fault, gl_string FROM versions WHERE effective_start_datetime > reach
UNION ALL
SELECT account_key, 'overlap', gl_string FROM versions WHERE effective_start_datetime < reach
UNION ALL
SELECT account_key, 'empty', gl_string FROM versions WHERE effective_end_datetime <= effective_start_datetime
UNION ALL
SELECT account_key, 'flag', gl_string FROM versions WHERE is_current <> (effective_end_datetime = '9999-12-31')
UNION ALL
SELECT account_key, 'type1_mismatch', gl_string FROM versions WHERE [account_name, owner_email] <> newest
