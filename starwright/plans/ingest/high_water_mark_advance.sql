WITH changes (feed, change_date, change_id) AS (
    SELECT 'gl_entry_intermediate', source_record_date, source_record_id FROM gl_entry_intermediate
    UNION
    SELECT 'account_intermediate', source_record_date, source_record_id FROM account_intermediate
)
SELECT
    etl_config_id, table_name,
    count(change_id) OVER (PARTITION BY etl_config_id) AS pending_rows,
    coalesce(change_date, source_record_date) AS new_record_date,
    coalesce(change_id, source_record_id) AS new_record_id
FROM etl_config
LEFT JOIN changes ON feed = table_name AND (
    change_date < source_record_date OR change_date = source_record_date AND change_id <= source_record_id
) IS NOT TRUE
WHERE is_active AND table_name IN ('gl_entry_intermediate', 'account_intermediate')
QUALIFY row_number() OVER (PARTITION BY etl_config_id ORDER BY change_date DESC, change_id DESC) = 1
