-- Every column but gl_entry_key: which line gets which key is open.
WITH lines AS (
    SELECT
        journal_no, line_no, posted_datetime, amount, source_record_id,
        coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string,
        coalesce(payee_no, 'UNKNOWN') AS payee_no
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_no, line_no ORDER BY source_record_id DESC) = 1
), keyed AS (
    SELECT lines.*, coalesce(max(account_key), -1) AS account_key
    FROM lines LEFT JOIN dim_chart_of_accounts AS account ON account.gl_string = lines.gl_string
        AND effective_start_datetime <= posted_datetime AND posted_datetime < effective_end_datetime
    GROUP BY ALL
)
SELECT journal_no, line_no, gl_string, account_key, payee_no, posted_datetime, amount, source_record_id FROM keyed
