WITH checked (table_name, column_name) AS (
    SELECT 'gl_entry_intermediate', unnest(
        ['journal_no', 'line_no', 'gl_string', 'payee_no', 'posted_datetime', 'amount', 'memo', 'entered_by']
    )
    UNION ALL
    SELECT 'account_intermediate', unnest(
        ['gl_string', 'account_name', 'owner_email', 'account_type', 'cost_center', 'parent_gl_string']
    )
), landed (table_name, source_record_id, fields) AS (
    SELECT 'gl_entry_intermediate', source_record_id, to_json(entry) FROM gl_entry_intermediate AS entry
    UNION ALL
    SELECT 'account_intermediate', source_record_id, to_json(account) FROM account_intermediate AS account
), cells AS (
    SELECT table_name, column_name, source_record_id, json_extract_string(fields, column_name) AS cell
    FROM checked LEFT JOIN landed USING (table_name)
)
SELECT
    table_name, column_name,
    count(source_record_id) AS row_count,
    count(source_record_id) - count(cell) AS null_rows,
    count(*) FILTER (length(cell) > 255) AS too_long_rows,
    min(source_record_id) FILTER (cell IS NULL OR length(cell) > 255) AS first_bad_record_id
FROM cells
GROUP BY ALL
