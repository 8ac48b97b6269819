WITH landed AS (
    SELECT DISTINCT source_record_id, coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string
    FROM gl_entry_intermediate
)
SELECT source_record_id, gl_string, coalesce(max(account_key), -1) AS account_key, count(account_key) AS matches
FROM landed LEFT JOIN (FROM dim_chart_of_accounts WHERE is_current) USING (gl_string)
GROUP BY source_record_id, gl_string
