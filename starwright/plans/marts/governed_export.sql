SELECT
    gl_entry_key,
    (row_number() OVER (ORDER BY posted_datetime, gl_entry_key))::INTEGER AS position,
    journal_no, line_no, posted_datetime, cost_center, amount,
    'analyst_07' AS requested_by,
    count(*) OVER () AS matched_rows,
    matched_rows > 500 AS truncated
FROM fact_gl_entry JOIN dim_chart_of_accounts USING (account_key)
WHERE account_type = 'Expense' AND year(posted_datetime) = 2024
QUALIFY position <= 500
