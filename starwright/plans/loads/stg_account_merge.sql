SELECT gl_string, account_name, owner_email, account_type, cost_center, parent_gl_string
FROM (FROM stg_account UNION ALL BY NAME FROM account_intermediate)
WHERE gl_string IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gl_string ORDER BY source_record_id DESC NULLS LAST) = 1
