WITH pages AS (
    SELECT response_id, json_extract(try_cast(body AS JSON), '$.items[*]') AS items
    FROM api_responses
    WHERE http_status = 200
), records AS (
    SELECT response_id, place, list_transform(
        json_extract(item, ['$.payee_no', '$.name', '$.email', '$.phone', '$.address.city', '$.address.country']),
        lambda field: CASE WHEN json_type(field) = 'VARCHAR' THEN json_extract_string(field, '$') END
    ) AS fields
    FROM (SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM pages)
), newest AS (
    SELECT *, list_transform(fields, lambda field: sha256('demo-salt|' || nullif(
        translate(trim(field, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ))) AS tokens
    FROM records
    WHERE fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY response_id DESC, place DESC) = 1
)
SELECT
    fields[1] AS payee_no, response_id, tokens[2] AS name_token, tokens[3] AS email_token, tokens[4] AS phone_token,
    coalesce(fields[5], 'unknown') AS city, coalesce(fields[6], 'unknown') AS country
FROM newest
