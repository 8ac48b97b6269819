WITH calls AS (
    SELECT DISTINCT * FROM api_responses
)
SELECT response_id, 'backoff_ignored' AS anomaly, sync_id, request_id, lag(response_id) OVER pull AS other_response_id
FROM calls
WINDOW pull AS (PARTITION BY sync_id ORDER BY requested_datetime, response_id)
QUALIFY lag(http_status) OVER pull = 429
    AND requested_datetime < lag(requested_datetime + to_seconds(retry_after_seconds)) OVER pull
UNION ALL
SELECT response_id, 'answer_changed', sync_id, request_id, first_value(response_id) OVER tries
FROM calls
WHERE http_status = 200 AND body IS NOT NULL AND request_id IS NOT NULL
WINDOW tries AS (PARTITION BY request_id ORDER BY requested_datetime, response_id)
QUALIFY body <> first_value(body) OVER tries
