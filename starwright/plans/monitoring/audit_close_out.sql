WITH runs AS (
    SELECT etl_audit.*, count(etl_error_log_id) AS error_rows
    FROM etl_audit LEFT JOIN etl_error_log USING (execution_guid)
    GROUP BY ALL
)
SELECT
    etl_audit_id,
    coalesce(error_count, error_rows) AS error_count,
    coalesce(duration_seconds, date_diff('second', start_time, end_time)) AS duration_seconds,
    coalesce(status, if(error_rows > 0, 'Failed', if(end_time IS NULL, 'Open', 'Succeeded'))) AS status,
    if(
        runs.error_count IS NULL OR runs.status IS NULL OR runs.duration_seconds IS NULL AND end_time IS NOT NULL,
        TIMESTAMP '2025-07-01 02:00:00', modified_datetime
    ) AS modified_datetime
FROM runs
