WITH tables (table_name, layer, names, texts) AS (
    SELECT
        'gl_entry_intermediate', 'raw', ['journal_no', 'gl_string', 'payee_no', 'memo', 'entered_by'],
        list([journal_no, gl_string, payee_no, memo, entered_by])
    FROM gl_entry_intermediate
    UNION ALL
    SELECT
        'account_intermediate', 'raw', ['gl_string', 'account_name', 'owner_email', 'account_type', 'parent_gl_string'],
        list([gl_string, account_name, owner_email, account_type, parent_gl_string])
    FROM account_intermediate
    UNION ALL
    SELECT
        'file_arrivals', 'raw', ['channel', 'sender', 'file_name', 'declared_sha256', 'content'],
        list([channel, sender, file_name, declared_sha256, content])
    FROM file_arrivals
    UNION ALL
    SELECT 'api_responses', 'raw', ['request_id', 'body'], list([request_id, body]) FROM api_responses
    UNION ALL
    SELECT
        'stg_account', 'staging', ['gl_string', 'account_name', 'owner_email', 'account_type', 'parent_gl_string'],
        list([gl_string, account_name, owner_email, account_type, parent_gl_string])
    FROM stg_account
    UNION ALL
    SELECT
        'dim_chart_of_accounts', 'core',
        ['gl_string', 'account_name', 'owner_email', 'account_type', 'type1_hash', 'type2_hash', 'nk_hash'],
        list([gl_string, account_name, owner_email, account_type, type1_hash, type2_hash, nk_hash])
    FROM dim_chart_of_accounts
    UNION ALL
    SELECT
        'fact_gl_entry', 'core', ['journal_no', 'gl_string', 'payee_no', 'update_hash', 'nk_hash'],
        list([journal_no, gl_string, payee_no, update_hash, nk_hash])
    FROM fact_gl_entry
    UNION ALL
    SELECT
        'etl_error_log', 'log',
        [
            'execution_guid', 'db_name', 'object_name', 'application_name', 'packagename', 'user_name',
            'error_message', 'server_name', 'spid'
        ],
        list([
            execution_guid, db_name, object_name, application_name, packagename, user_name,
            error_message, server_name, spid
        ])
    FROM etl_error_log
), columns AS (
    SELECT
        *,
        [text[place] FOR text IN coalesce(texts, [])] AS found,
        '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+' AS email,
        '\+[0-9]([ -]?[0-9]){7,14}' AS phone
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM tables)
)
SELECT
    table_name,
    names[place] AS column_name,
    layer,
    len([1 FOR text IN found IF regexp_matches(text, email)]) AS email_rows,
    len([1 FOR text IN found IF regexp_matches(text, phone)]) AS phone_rows,
    len([1 FOR text IN found IF regexp_matches(text, email) OR regexp_matches(text, phone)]) AS personal_rows,
    personal_rows > 0 AND layer <> 'raw' AS exposed
FROM columns
