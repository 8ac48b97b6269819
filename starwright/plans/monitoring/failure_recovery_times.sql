WITH runs AS (
    SELECT etl_audit.*, count(etl_error_log_id) AS error_rows
    FROM etl_audit LEFT JOIN etl_error_log USING (execution_guid)
    GROUP BY ALL
), ordered AS (
    SELECT
        *,
        row_number() OVER worker - count(*) FILTER (error_rows > 0) OVER worker AS streak,
        lead(CASE WHEN error_rows = 0 THEN end_time END) OVER worker AS next_success
    FROM runs
    WHERE error_rows > 0 OR end_time IS NOT NULL
    WINDOW worker AS (PARTITION BY sproc_name, machinename ORDER BY start_time, etl_audit_id)
)
SELECT
    first(etl_audit_id ORDER BY start_time, etl_audit_id) AS first_audit_id,
    sproc_name, machinename,
    min(start_time) AS began,
    count(*) AS failed_runs,
    sum(error_rows)::BIGINT AS error_rows,
    max(next_success) AS recovered,
    date_diff('second', began, recovered) AS outage_seconds
FROM ordered
WHERE ordered.error_rows > 0
GROUP BY sproc_name, machinename, streak
