WITH lines AS (
    SELECT
        journal_no, line_no, posted_datetime, amount,
        coalesce(replace(gl_string, '-', '00'), 'UNKNOWN') AS gl_string,
        coalesce(payee_no, 'UNKNOWN') AS payee_no
    FROM gl_entry_intermediate
    WHERE COLUMNS(['journal_no', 'line_no', 'posted_datetime', 'amount']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_no, line_no ORDER BY source_record_id DESC) = 1
), both_marts AS (
    SELECT false AS is_new, gl_string, posted_datetime, amount FROM fact_gl_entry
    UNION ALL
    SELECT
        true, coalesce(lines.gl_string, stored.gl_string), coalesce(lines.posted_datetime, stored.posted_datetime),
        coalesce(lines.amount, stored.amount)
    FROM fact_gl_entry AS stored FULL JOIN lines USING (journal_no, line_no)
)
SELECT
    gl_string,
    date_trunc('month', posted_datetime)::DATE AS month,
    count(*) FILTER (NOT is_new) AS old_lines,
    sum(if(is_new, 0, amount))::DECIMAL(28, 2) AS old_amount,
    count(*) FILTER (is_new) AS new_lines,
    sum(if(is_new, amount, 0))::DECIMAL(28, 2) AS new_amount
FROM both_marts
GROUP BY gl_string, month
HAVING old_lines <> new_lines OR old_amount <> new_amount
