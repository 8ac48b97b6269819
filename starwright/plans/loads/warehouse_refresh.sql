WITH staged AS (
    SELECT *
    FROM (FROM stg_account UNION ALL BY NAME FROM account_intermediate)
    QUALIFY row_number() OVER (PARTITION BY gl_string ORDER BY source_record_id DESC NULLS LAST) = 1
), accounts AS (
    SELECT replace(gl_string, '-', '00') AS account, account_type, cost_center
    FROM staged
    QUALIFY gl_string = min(gl_string) OVER (PARTITION BY account)
), lines AS (
    SELECT replace(gl_string, '-', '00') AS account, posted_datetime, amount
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_no, line_no ORDER BY source_record_id DESC) = 1
)
SELECT
    date_trunc('month', posted_datetime)::DATE AS month,
    coalesce(account_type, 'unknown') AS account_type,
    coalesce(cost_center, -1) AS cost_center,
    count(*) AS line_count,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM lines LEFT JOIN accounts USING (account)
GROUP BY ALL
