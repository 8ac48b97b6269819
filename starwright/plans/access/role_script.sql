WITH principals AS (
    SELECT *, '[' || replace(name, ']', ']]') || ']' AS quoted FROM db_principals
), roles AS (
    SELECT * FROM principals WHERE type = 'R' AND name <> 'public'
), members AS (
    SELECT DISTINCT name, quoted, unnest(member_of) AS role_name FROM principals WHERE type IN ('S', 'U', 'G')
)
SELECT 'role' AS section, name AS role_name, NULL AS member_name, format('CREATE ROLE {};', quoted) AS statement
FROM roles
UNION ALL
SELECT 'member', roles.name, members.name, format('ALTER ROLE {} ADD MEMBER {};', roles.quoted, members.quoted)
FROM members JOIN roles ON roles.name = members.role_name
