WITH protected AS (
    SELECT DISTINCT
        *,
        regexp_replace(
            regexp_replace(memo, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+', '[email]', 'g'),
            '\+[0-9]([ -]?[0-9]){7,14}', '[phone]', 'g'
        ) AS masked_memo,
        translate(trim(entered_by, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author
    FROM gl_entry_intermediate
)
SELECT
    source_record_id, journal_no, line_no, amount, masked_memo AS memo,
    sha256('demo-salt|' || nullif(author, '')) AS entered_by_token,
    masked_memo IS DISTINCT FROM protected.memo AS masked
FROM protected
