WITH named AS (
    SELECT coalesce(COLUMNS(['server_name', 'object_name']), 'unknown'), execution_guid, logged_datetime
    FROM etl_error_log
), spaced AS (
    SELECT *, (logged_datetime <= lag(logged_datetime) OVER origin + INTERVAL 600 SECOND) IS NOT TRUE AS opens
    FROM named
    WINDOW origin AS (PARTITION BY server_name, object_name ORDER BY logged_datetime)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY server_name, object_name ORDER BY logged_datetime) AS burst
    FROM spaced
)
SELECT
    server_name, object_name, min(logged_datetime) AS first_logged, max(logged_datetime) AS last_logged,
    count(*) AS errors, count(DISTINCT execution_guid) AS runs
FROM numbered
GROUP BY server_name, object_name, burst
HAVING count(*) >= 3
