WITH landed AS (
    SELECT DISTINCT source_record_id, replace(gl_string, '-', '00') AS gl_string, posted_datetime
    FROM gl_entry_intermediate
), compared AS (
    SELECT *, effective_start_datetime <= posted_datetime AND posted_datetime < effective_end_datetime AS is_valid
    FROM landed LEFT JOIN dim_chart_of_accounts USING (gl_string)
)
SELECT
    source_record_id,
    coalesce(max(account_key) FILTER (is_valid), -1) AS account_key,
    coalesce(arg_max(cost_center, account_key) FILTER (is_valid), -1) AS cost_center,
    CASE
        WHEN gl_string IS NULL OR posted_datetime IS NULL THEN 'no_input'
        WHEN count(nk_hash) = 0 THEN 'no_account'
        WHEN count(*) FILTER (is_valid) = 0 THEN 'no_version'
        WHEN count(*) FILTER (is_valid) > 1 THEN 'ambiguous'
        ELSE 'found'
    END AS outcome
FROM compared
GROUP BY source_record_id, gl_string, posted_datetime
