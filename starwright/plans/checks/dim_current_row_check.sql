SELECT
    gl_string,
    if(bool_or(is_current), 'several_current', 'none_current') AS fault,
    count(*) AS versions,
    count(*) FILTER (is_current) AS current_rows,
    last(account_key ORDER BY effective_start_datetime, account_key) AS latest_account_key
FROM dim_chart_of_accounts
GROUP BY gl_string
HAVING current_rows <> 1
