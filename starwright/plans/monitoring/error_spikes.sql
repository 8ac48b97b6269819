WITH days AS (
    SELECT coalesce(object_name, 'unknown') AS object_name, logged_datetime::DATE AS log_date, count(*) AS errors
    FROM etl_error_log
    GROUP BY ALL
)
SELECT
    days.*,
    coalesce(sum(earlier.errors), 0)::BIGINT AS prior_errors,
    days.errors >= 5 AND 7 * days.errors > 3 * prior_errors AS is_spike
FROM days LEFT JOIN days AS earlier ON earlier.object_name = days.object_name
    AND days.log_date - earlier.log_date BETWEEN 1 AND 7
GROUP BY days.object_name, days.log_date, days.errors
