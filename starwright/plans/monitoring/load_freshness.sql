WITH runs AS (
    SELECT etl_audit.*, count(etl_error_log_id) AS error_rows
    FROM etl_audit LEFT JOIN etl_error_log USING (execution_guid)
    GROUP BY ALL
), judged AS (
    SELECT *, max(end_time) FILTER (error_rows = 0) OVER (PARTITION BY sproc_name) AS last_success FROM runs
)
SELECT
    etl_config_id, table_name, coalesce(owner, 'unknown') AS owner, last_success,
    date_diff('second', last_success, TIMESTAMP '2025-07-01') AS age_seconds,
    (age_seconds <= 86400) IS NOT TRUE AS stale,
    count(etl_audit_id) FILTER (
        (end_time IS NULL OR error_rows > 0) AND (start_time > last_success OR last_success IS NULL)
    ) AS attempts_since
FROM etl_config LEFT JOIN judged USING (sproc_name)
WHERE is_active
GROUP BY ALL
