WITH mark AS (
    SELECT source_record_date AS mark_date, source_record_id AS mark_id
    FROM etl_config
    WHERE table_name = 'gl_entry_intermediate' AND is_active
    ORDER BY etl_config_id DESC
    LIMIT 1
)
SELECT DISTINCT *
FROM gl_entry_intermediate
ANTI JOIN mark ON source_record_date < mark_date OR source_record_date = mark_date AND source_record_id <= mark_id
