WITH landed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source_record_id) > 1 AS is_copy,
        journal_no IS NULL OR line_no IS NULL OR posted_datetime IS NULL OR amount IS NULL AS is_incomplete
    FROM gl_entry_intermediate
), fates AS (
    SELECT landed_datetime::DATE AS landed_date, amount, CASE
        WHEN is_copy THEN 'repeated'
        WHEN is_incomplete THEN 'rejected'
        WHEN source_record_id < max(source_record_id) OVER (PARTITION BY journal_no, line_no, is_incomplete)
            THEN 'superseded'
        ELSE 'kept'
    END AS fate
    FROM landed
)
SELECT
    landed_date,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    sum(if(fate = 'kept', amount, 0))::DECIMAL(28, 2) AS kept_amount
FROM fates
GROUP BY ALL
