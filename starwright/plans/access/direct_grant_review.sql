WITH granted AS (
    SELECT grantee_principal_id AS principal_id, (class_desc, major_id, minor_id, permission_name) AS entitlement, *
    FROM db_permissions
    WHERE state IN ('G', 'W') AND permission_name <> 'CONNECT'
)
SELECT
    principal_id, name,
    count(DISTINCT entitlement) AS grants,
    count(DISTINCT entitlement) FILTER (permission_name IN ('INSERT', 'UPDATE', 'DELETE')) AS write_grants,
    count(DISTINCT entitlement) FILTER (state = 'W') AS regrantable
FROM db_principals JOIN granted USING (principal_id)
WHERE type <> 'R' AND name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
GROUP BY ALL
