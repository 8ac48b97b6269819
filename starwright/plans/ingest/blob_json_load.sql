WITH files AS (
    SELECT arrival_id, string_split(content, chr(10)) AS lines
    FROM file_arrivals
    WHERE channel = 'blob'
    QUALIFY row_number() OVER (PARTITION BY sender, file_name ORDER BY arrived_datetime DESC, arrival_id DESC) = 1
), numbered AS (
    SELECT arrival_id, generate_subscripts(lines, 1) AS file_line, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), fields AS (
    SELECT
        *,
        json_extract(try_cast(line AS JSON), '$.line_no')::VARCHAR AS line_text,
        list_transform(
            json_extract(try_cast(line AS JSON), ['$.journal_no', '$.account.gl_string', '$.posted_date', '$.amount']),
            lambda field: CASE WHEN json_type(field) = 'VARCHAR' THEN json_extract_string(field, '$') END
        ) AS texts
    FROM numbered
    WHERE line <> ''
)
SELECT
    arrival_id,
    file_line::INTEGER AS file_line,
    (
        texts[1] <> ''
        AND regexp_full_match(line_text, '[0-9]{1,9}')
        AND regexp_full_match(texts[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(texts[3] AS DATE)) > 0
        AND regexp_full_match(texts[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    ) IS TRUE AS valid,
    CASE WHEN valid THEN texts[1] END AS journal_no,
    CASE WHEN valid THEN line_text::INTEGER END AS line_no,
    CASE WHEN valid THEN coalesce(replace(texts[2], '-', '00'), 'UNKNOWN') END AS gl_string,
    CASE WHEN valid THEN texts[3]::DATE END AS posted_date,
    CASE WHEN valid THEN texts[4]::DECIMAL(18, 2) END AS amount
FROM fields
