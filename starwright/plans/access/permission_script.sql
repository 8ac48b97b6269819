WITH wordings (state, pattern) AS (
    VALUES
        ('G', 'GRANT {} ON {} TO {};'),
        ('W', 'GRANT {} ON {} TO {} WITH GRANT OPTION;'),
        ('D', 'DENY {} ON {} TO {};')
), quoted AS (
    SELECT
        pattern, permission_name, class_desc, major_id, minor_id,
        '[' || replace(COLUMNS(['name', 'schema_name', 'object_name', 'column_name']), ']', ']]') || ']'
    FROM db_permissions JOIN wordings USING (state) JOIN db_principals ON principal_id = grantee_principal_id
    WHERE principal_id > 0 AND name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
), located AS (
    SELECT *, CASE
        WHEN class_desc = 'DATABASE' THEN 'DATABASE::[dw]'
        WHEN class_desc = 'SCHEMA' THEN format('SCHEMA::{}', schema_name)
        WHEN class_desc <> 'OBJECT_OR_COLUMN' THEN format('{}::{}', class_desc, major_id)
        WHEN minor_id = 0 THEN format('{}.{}', schema_name, object_name)
        ELSE format('{}.{}({})', schema_name, object_name, column_name)
    END AS securable
    FROM quoted
)
SELECT DISTINCT format(pattern, permission_name, securable, name) AS statement FROM located WHERE securable IS NOT NULL
