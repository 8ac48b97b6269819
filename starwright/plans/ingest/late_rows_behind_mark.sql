WITH marked AS (
    SELECT *, max(source_record_date) OVER (
        ORDER BY landed_datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS mark
    FROM (SELECT DISTINCT source_record_id, source_record_date, landed_datetime FROM gl_entry_intermediate)
)
SELECT
    landed_datetime::DATE AS landed_date,
    count(*) AS row_count,
    count(*) FILTER (source_record_date < mark) AS behind_rows,
    max(date_sub('second', source_record_date, mark)) FILTER (source_record_date < mark) AS max_behind_seconds
FROM marked
GROUP BY ALL
