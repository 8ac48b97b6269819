WITH files AS (
    SELECT
        arrival_id,
        string_split(content, chr(10)) AS lines,
        string_split(lower(regexp_replace(lines[1], '[^A-Za-z|]', '', 'g')), '|') AS names
    FROM file_arrivals
    WHERE channel = 'sftp' AND lower(declared_sha256) = sha256(content)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_datetime, arrival_id) = 1
), numbered AS (
    SELECT
        arrival_id, names, generate_subscripts(lines, 1) AS file_line, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), fields AS (
    SELECT
        *,
        string_split(line, '|') AS parts,
        trim(parts[list_position(names, 'journalno')], ' ') AS journal_text,
        trim(parts[list_position(names, 'lineno')], ' ') AS line_text,
        trim(parts[list_position(names, 'glstring')], ' ') AS account_text,
        trim(parts[list_position(names, 'posteddate')], ' ') AS date_text,
        trim(parts[list_position(names, 'amount')], ' ') AS amount_text
    FROM numbered
    WHERE file_line > 1 AND line <> ''
)
SELECT
    arrival_id,
    file_line::INTEGER AS file_line,
    (
        len(parts) = len(names) AND journal_text <> '' AND account_text IS NOT NULL
        AND regexp_full_match(line_text, '[0-9]{1,9}')
        AND regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(date_text AS DATE)) > 0
        AND regexp_full_match(amount_text, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    ) IS TRUE AS valid,
    CASE WHEN valid THEN journal_text END AS journal_no,
    CASE WHEN valid THEN line_text::INTEGER END AS line_no,
    CASE WHEN valid THEN coalesce(nullif(replace(account_text, '-', '00'), ''), 'UNKNOWN') END AS gl_string,
    CASE WHEN valid THEN date_text::DATE END AS posted_date,
    CASE WHEN valid THEN amount_text::DECIMAL(18, 2) END AS amount
FROM fields
