WITH lines AS (
    SELECT
        journal_no, line_no, posted_datetime, amount,
        coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string,
        coalesce(payee_no, 'UNKNOWN') AS payee_no
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_no, line_no ORDER BY source_record_id DESC) = 1
)
SELECT
    gl_string, date_trunc('month', posted_datetime)::DATE AS month,
    count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM lines
GROUP BY ALL
