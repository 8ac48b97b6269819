SELECT
    etl_audit_id, package_name, coalesce(owner, 'unknown') AS owner, sla_seconds,
    date_diff('second', start_time, coalesce(end_time, TIMESTAMP '2025-07-01')) AS elapsed_seconds,
    elapsed_seconds - sla_seconds AS over_seconds,
    end_time IS NULL AS still_open
FROM etl_audit JOIN etl_config ON etl_config_id = package_id
WHERE is_active AND over_seconds > 0
