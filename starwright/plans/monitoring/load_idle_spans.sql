WITH expected AS (
    SELECT *, unnest(generate_series(DATE '2025-04-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM etl_config
    WHERE is_active
), idle AS (
    SELECT *, day - (row_number() OVER (PARTITION BY etl_config_id ORDER BY day))::INTEGER AS stretch
    FROM expected ANTI JOIN etl_audit AS run ON run.sproc_name = expected.sproc_name AND start_time::DATE = day
)
SELECT etl_config_id, min(day) AS first_date, max(day) AS last_date, count(*)::INTEGER AS days, package_name
FROM idle
GROUP BY etl_config_id, package_name, stretch
