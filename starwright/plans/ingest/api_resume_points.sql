WITH calls AS (
    SELECT DISTINCT *, (http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT') IS TRUE AS good
    FROM api_responses
), syncs AS (
    SELECT
        sync_id,
        max(total_pages) AS total_pages,
        coalesce(list(DISTINCT page_no) FILTER (good), []) AS done,
        count(*) FILTER (NOT good) AS failed_calls,
        max(requested_datetime) AS last_requested
    FROM calls
    GROUP BY sync_id
), gaps AS (
    SELECT *, list_filter(generate_series(1, len(done) + 1), lambda page: NOT list_contains(done, page))[1] AS first_gap
    FROM syncs
)
SELECT
    sync_id, total_pages, len(done) AS pages_done, failed_calls,
    if(first_gap > total_pages, NULL, first_gap)::INTEGER AS next_page,
    next_page IS NULL AS complete,
    last_requested
FROM gaps
