WITH RECURSIVE memberships AS (
    SELECT member.principal_id, role.principal_id AS role_id
    FROM (SELECT principal_id, unnest(member_of) AS name FROM db_principals) AS member
    JOIN db_principals AS role ON role.name = member.name AND role.type = 'R' AND role.name <> 'public'
), held (principal_id, holder) AS (
    SELECT principal_id, principal_id FROM db_principals WHERE type <> 'R'
    UNION
    SELECT held.principal_id, role_id FROM held JOIN memberships ON memberships.principal_id = holder
)
SELECT
    principal_id, class_desc, major_id, minor_id, permission_name,
    NOT bool_or(state = 'D') AS allowed,
    bool_or(holder = principal_id) AS direct,
    count(DISTINCT holder) AS holders
FROM held JOIN db_permissions ON grantee_principal_id = holder
WHERE state IN ('G', 'W', 'D')
GROUP BY ALL
