WITH changes AS (
    SELECT DISTINCT *, date_diff('second', source_record_date, landed_datetime) AS delay FROM gl_entry_intermediate
)
SELECT
    date_trunc('hour', source_record_date) AS hour_start,
    count(*) AS changes,
    count(*) FILTER (journal_no IS NULL OR line_no IS NULL OR posted_datetime IS NULL OR amount IS NULL) AS unusable,
    count(*) FILTER (delay > 7200) AS late,
    max(delay) AS max_delay_seconds
FROM changes
GROUP BY ALL
