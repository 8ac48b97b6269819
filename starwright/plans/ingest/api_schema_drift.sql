WITH items AS (
    SELECT requested_datetime, unnest(json_extract(try_cast(body AS JSON), '$.items[*]')) AS item
    FROM (SELECT DISTINCT * FROM api_responses WHERE http_status = 200)
), fields AS (
    SELECT requested_datetime, unnest(json_keys(item)) AS field, json_type(unnest(json_extract(item, '$.*'))) AS kind
    FROM items
    WHERE json_type(item) = 'OBJECT'
), seen AS (
    SELECT
        field,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number'
        END AS json_type,
        count(*) AS item_count,
        min(requested_datetime) AS first_seen,
        max(requested_datetime) AS last_seen
    FROM fields
    GROUP BY ALL
)
SELECT
    *,
    field IN ('payee_no', 'name', 'email', 'phone') AND json_type IN ('string', 'null')
    OR field = 'address' AND json_type IN ('object', 'null') AS expected
FROM seen
