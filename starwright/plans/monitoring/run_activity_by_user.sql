WITH runs AS (
    SELECT etl_audit.*, count(etl_error_log_id) AS error_rows
    FROM etl_audit LEFT JOIN etl_error_log USING (execution_guid)
    GROUP BY ALL
)
SELECT
    userid,
    count(*) AS runs,
    count(*) FILTER (packagename = 'Manual') AS manual_runs,
    count(*) FILTER (error_rows > 0) AS failed_runs,
    count(DISTINCT runs.sproc_name) AS procedures,
    count(DISTINCT machinename) AS machines,
    sum(coalesce(insert_count, 0)::BIGINT + coalesce(update_count, 0))::BIGINT AS rows_written,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(DISTINCT owner) AS owners,
    owners > 1 AS shared
FROM runs LEFT JOIN etl_config ON etl_config_id = package_id
GROUP BY userid
