WITH RECURSIVE roles AS (
    SELECT principal_id AS role_id, name AS role_name FROM db_principals WHERE type = 'R' AND name <> 'public'
), memberships AS (
    SELECT DISTINCT principal_id, role_id
    FROM (SELECT principal_id, unnest(member_of) AS role_name FROM db_principals) JOIN roles USING (role_name)
), held (principal_id, role_id, depth) USING KEY (principal_id, role_id) AS (
    SELECT principal_id, role_id, 1 FROM memberships
    UNION ALL
    SELECT DISTINCT held.principal_id, memberships.role_id, held.depth + 1
    FROM held JOIN memberships ON memberships.principal_id = held.role_id
    ANTI JOIN recurring.held AS known ON known.principal_id = held.principal_id AND known.role_id = memberships.role_id
)
SELECT principal_id, role_id, role_name, depth FROM held JOIN roles USING (role_id) WHERE principal_id <> role_id
