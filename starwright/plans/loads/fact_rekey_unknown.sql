WITH members AS (
    FROM dim_chart_of_accounts WHERE account_key <> -1
), candidates AS (
    FROM fact_gl_entry ANTI JOIN members USING (account_key)
), best AS (
    SELECT gl_entry_key, candidates.account_key AS old_account_key, coalesce(members.account_key, -1) AS new_account_key
    FROM candidates LEFT JOIN members ON members.gl_string = candidates.gl_string
        AND (posted_datetime < effective_start_datetime OR posted_datetime < effective_end_datetime)
    QUALIFY row_number() OVER (
        PARTITION BY gl_entry_key ORDER BY greatest(effective_start_datetime, posted_datetime), members.account_key DESC
    ) = 1
)
FROM best WHERE old_account_key <> new_account_key
