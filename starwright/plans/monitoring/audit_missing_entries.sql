WITH runs AS (
    SELECT etl_audit.*, count(etl_error_log_id) AS error_rows
    FROM etl_audit LEFT JOIN etl_error_log USING (execution_guid)
    GROUP BY ALL
), findings AS (
    SELECT *, unnest([
        CASE
            WHEN end_time IS NULL THEN if(error_rows > 0, 'failed_open', 'never_closed')
            WHEN error_rows = 0 AND insert_count IS NULL AND update_count IS NULL THEN 'no_counts'
        END,
        CASE WHEN end_time < start_time THEN 'ends_before_start' END
    ]) AS finding
    FROM runs
)
SELECT finding, etl_audit_id AS log_id, execution_guid, packagename, start_time AS seen_at
FROM findings
WHERE finding IS NOT NULL
UNION ALL
SELECT 'error_without_run', etl_error_log_id, execution_guid, packagename, logged_datetime
FROM etl_error_log ANTI JOIN etl_audit USING (execution_guid)
