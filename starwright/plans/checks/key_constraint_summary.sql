WITH verdicts (table_name, rule, key_columns, violating_rows) AS (
    SELECT 'stg_account', 'primary key', 'gl_string', count(*)
    FROM (FROM stg_account QUALIFY count(*) OVER (PARTITION BY gl_string) > 1)
    UNION ALL
    SELECT 'dim_chart_of_accounts', 'primary key', 'account_key', count(*)
    FROM (FROM dim_chart_of_accounts QUALIFY count(*) OVER (PARTITION BY account_key) > 1)
    UNION ALL
    SELECT 'dim_chart_of_accounts', 'unique while current', 'gl_string', count(*)
    FROM (FROM dim_chart_of_accounts WHERE is_current QUALIFY count(*) OVER (PARTITION BY gl_string) > 1)
    UNION ALL
    SELECT 'fact_gl_entry', 'primary key', 'gl_entry_key', count(*)
    FROM (FROM fact_gl_entry QUALIFY count(*) OVER (PARTITION BY gl_entry_key) > 1)
    UNION ALL
    SELECT 'fact_gl_entry', 'unique', 'journal_no,line_no', count(*)
    FROM (FROM fact_gl_entry QUALIFY count(*) OVER (PARTITION BY journal_no, line_no) > 1)
    UNION ALL
    SELECT 'fact_gl_entry', 'foreign key', 'account_key', count(*)
    FROM fact_gl_entry ANTI JOIN dim_chart_of_accounts USING (account_key)
    UNION ALL
    SELECT 'etl_audit', 'primary key', 'etl_audit_id', count(*)
    FROM (FROM etl_audit QUALIFY count(*) OVER (PARTITION BY etl_audit_id) > 1)
    UNION ALL
    SELECT 'etl_audit', 'unique', 'execution_guid', count(*)
    FROM (FROM etl_audit QUALIFY count(*) OVER (PARTITION BY execution_guid) > 1)
    UNION ALL
    SELECT 'etl_error_log', 'primary key', 'etl_error_log_id', count(*)
    FROM (FROM etl_error_log QUALIFY count(*) OVER (PARTITION BY etl_error_log_id) > 1)
    UNION ALL
    SELECT 'etl_error_log', 'foreign key', 'execution_guid', count(execution_guid)
    FROM etl_error_log ANTI JOIN etl_audit USING (execution_guid)
)
SELECT *, violating_rows = 0 AS holds FROM verdicts
