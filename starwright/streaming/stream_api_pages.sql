WITH responses AS (
    SELECT DISTINCT *, http_status = 200 AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY' AS good
    FROM api_responses
), pages AS (
    SELECT sync_id, page_no, count(*) AS calls, count(*) FILTER (good) AS good_calls,
        max(response_id) FILTER (good) AS response_id
    FROM responses
    GROUP BY sync_id, page_no
)
SELECT pages.*, request_id, sha256(body) AS response_hash, json_array_length(body, '$.items')::INTEGER AS item_count
FROM pages LEFT JOIN responses ON responses.response_id = pages.response_id
