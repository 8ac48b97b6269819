WITH landed AS (
    SELECT *
    FROM account_intermediate
    WHERE gl_string IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gl_string ORDER BY source_record_id DESC) = 1
)
SELECT gl_string, 'changed' AS change, concat_ws(
    ',',
    CASE WHEN staged.account_name IS DISTINCT FROM landed.account_name THEN 'account_name' END,
    CASE WHEN staged.owner_email IS DISTINCT FROM landed.owner_email THEN 'owner_email' END,
    CASE WHEN staged.account_type IS DISTINCT FROM landed.account_type THEN 'account_type' END,
    CASE WHEN staged.cost_center IS DISTINCT FROM landed.cost_center THEN 'cost_center' END,
    CASE WHEN staged.parent_gl_string IS DISTINCT FROM landed.parent_gl_string THEN 'parent_gl_string' END
) AS changed_columns
FROM stg_account AS staged JOIN landed USING (gl_string)
WHERE changed_columns <> ''
UNION ALL
SELECT gl_string, 'inserted', NULL FROM landed ANTI JOIN stg_account USING (gl_string)
UNION ALL
SELECT gl_string, 'missing', NULL FROM stg_account ANTI JOIN landed USING (gl_string)
