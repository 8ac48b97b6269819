SELECT etl_error_log_id, etl_audit_id, run.sproc_name, userid, start_time, coalesce(owner, 'unknown') AS owner
FROM etl_error_log AS error
LEFT JOIN etl_audit AS run ON run.execution_guid = error.execution_guid
    AND logged_datetime BETWEEN start_time AND start_time + INTERVAL 24 HOUR
LEFT JOIN etl_config ON etl_config_id = package_id
QUALIFY row_number() OVER (PARTITION BY etl_error_log_id ORDER BY start_time DESC, etl_audit_id DESC) = 1
