WITH expected AS (
    SELECT gl_entry_key, line.gl_string, line.account_key, coalesce(max(valid.account_key), -1) AS expected_account_key
    FROM fact_gl_entry AS line LEFT JOIN dim_chart_of_accounts AS valid ON valid.gl_string = line.gl_string
        AND effective_start_datetime <= posted_datetime AND posted_datetime < effective_end_datetime
    GROUP BY ALL
)
FROM expected WHERE account_key <> expected_account_key
