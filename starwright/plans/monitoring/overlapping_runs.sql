WITH runs AS (
    FROM etl_audit WHERE end_time > start_time
)
SELECT
    run.etl_audit_id, sproc_name, machinename, run.start_time, count(*) AS running, max(earlier.end_time) AS busy_until
FROM runs AS run JOIN runs AS earlier USING (sproc_name, machinename)
WHERE (earlier.start_time, earlier.etl_audit_id) < (run.start_time, run.etl_audit_id)
    AND earlier.end_time > run.start_time
GROUP BY ALL
