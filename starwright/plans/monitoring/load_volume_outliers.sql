WITH runs AS (
    SELECT *, coalesce(insert_count, 0)::BIGINT + coalesce(update_count, 0) AS row_count
    FROM etl_audit
    WHERE insert_count IS NOT NULL OR update_count IS NOT NULL
)
SELECT
    etl_audit_id, sproc_name, row_count,
    quantile_disc(row_count, 0.5) OVER recent AS usual_rows,
    CASE WHEN 10 * row_count < usual_rows THEN 'low' WHEN row_count > 10 * usual_rows THEN 'high' END AS direction
FROM runs
WINDOW recent AS (
    PARTITION BY sproc_name, machinename ORDER BY start_time, etl_audit_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 9 AND direction IS NOT NULL
