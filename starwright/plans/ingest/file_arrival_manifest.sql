WITH hashed AS (
    SELECT *, sha256(content) AS sha256, lower(declared_sha256) = sha256(content) AS verified FROM file_arrivals
), firsts AS (
    SELECT *, first_value(arrival_id) OVER copies AS first_id
    FROM hashed
    WINDOW copies AS (PARTITION BY sha256, verified ORDER BY arrived_datetime, arrival_id)
)
SELECT
    arrival_id, sender, file_name, arrived_datetime, strlen(content) AS bytes, sha256,
    CASE
        WHEN declared_sha256 IS NULL THEN 'unsigned'
        WHEN NOT verified THEN 'mismatch'
        WHEN first_id <> arrival_id THEN 'replay'
        ELSE 'accepted'
    END AS verdict,
    CASE WHEN verdict = 'replay' THEN first_id END AS replay_of
FROM firsts
