WITH matched AS (
    SELECT etl_error_log_id, error_message, regexp_extract(
        error_message,
        '(?s)^Error: (-?\d{1,9}) Severity: (-?\d{1,9}) State: (-?\d{1,9}) Line: (-?\d{1,9}) '
        || 'Procedure: (.*?) MSG: (.*)$',
        ['number', 'severity', 'state', 'line', 'name', 'text']
    ) AS parts
    FROM etl_error_log
)
SELECT
    etl_error_log_id,
    (parts.number <> '') IS TRUE AS parsed,
    nullif(try_cast(parts.number AS INTEGER), -1) AS error_number,
    nullif(try_cast(parts.severity AS INTEGER), -1) AS severity,
    nullif(try_cast(parts.state AS INTEGER), -1) AS error_state,
    nullif(try_cast(parts.line AS INTEGER), -1) AS error_line,
    if(parsed, parts.name, NULL) AS procedure_name,
    if(parsed, parts.text, error_message) AS message_text
FROM matched
