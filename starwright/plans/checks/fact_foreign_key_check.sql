SELECT gl_entry_key, account_key, journal_no, line_no, gl_string
FROM fact_gl_entry
WHERE account_key NOT IN (SELECT account_key FROM dim_chart_of_accounts)
