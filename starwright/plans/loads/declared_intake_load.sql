WITH delivered AS (
    SELECT DISTINCT *, if(landed_datetime < '2025-06-24', 1, 2) AS delivery FROM gl_entry_intermediate
), judged AS (
    SELECT
        *,
        max(source_record_date) FILTER (delivery = 1) OVER () - INTERVAL 72 HOURS AS reach,
        CASE
            WHEN delivery = 2 AND source_record_date < reach THEN 'behind_mark'
            WHEN journal_no IS NULL OR line_no IS NULL OR posted_datetime IS NULL OR amount IS NULL THEN 'incomplete'
            ELSE 'staged'
        END AS status,
        translate(trim(entered_by, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author
    FROM delivered
)
SELECT
    source_record_id, status, delivery, journal_no, line_no, amount,
    sha256('demo-salt|' || nullif(author, '')) AS entered_by_token,
    regexp_replace(
        regexp_replace(memo, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+', '[email]', 'g'),
        '\+[0-9]([ -]?[0-9]){7,14}', '[phone]', 'g'
    ) AS memo
FROM judged
QUALIFY status <> 'staged' OR source_record_id = max(source_record_id) OVER (PARTITION BY status, journal_no, line_no)
