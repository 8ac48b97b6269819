WITH counted AS (
    SELECT *, len(list_filter(
        string_split(content, chr(10))[if(channel = 'sftp', 2, 1):], lambda line: line NOT IN ('', chr(13))
    )) AS found_rows
    FROM file_arrivals
)
SELECT arrival_id, sender, file_name, declared_rows, found_rows, declared_rows - found_rows AS missing_rows
FROM counted
WHERE declared_rows <> found_rows
