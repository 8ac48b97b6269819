WITH calls AS (
    SELECT DISTINCT
        response_id, request_id, sha256(body) AS response_hash, http_status = 200 AND body IS NOT NULL AS good
    FROM api_responses
), judged AS (
    SELECT *, CASE WHEN good THEN min(response_id) OVER (PARTITION BY response_hash, good) END AS landed_as FROM calls
)
SELECT
    response_id, request_id, response_hash,
    CASE WHEN landed_as IS NULL THEN 'failed' WHEN landed_as = response_id THEN 'landed' ELSE 'repeat' END AS action,
    landed_as
FROM judged
