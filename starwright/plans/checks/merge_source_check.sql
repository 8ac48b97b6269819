SELECT
    journal_no, line_no,
    count(*) AS row_count,
    count(DISTINCT source_record_id) AS change_count,
    count(DISTINCT (gl_string, payee_no, posted_datetime, amount)) AS value_count,
    max(source_record_id) AS latest_record_id,
    count(loaded) > 0 AS in_target
FROM gl_entry_intermediate
LEFT JOIN (SELECT DISTINCT journal_no, line_no, true AS loaded FROM fact_gl_entry) USING (journal_no, line_no)
WHERE journal_no IS NOT NULL AND line_no IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
