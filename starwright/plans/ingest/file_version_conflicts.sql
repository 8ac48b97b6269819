SELECT
    arrival_id, sender, file_name,
    (row_number() OVER versions)::INTEGER AS version,
    lag(arrival_id) OVER versions AS previous_arrival_id,
    sha256(content) AS sha256,
    sha256(lag(content) OVER versions) AS previous_sha256,
    strlen(content) - strlen(lag(content) OVER versions) AS bytes_change
FROM file_arrivals
WINDOW versions AS (PARTITION BY sender, file_name ORDER BY arrived_datetime, arrival_id)
QUALIFY content <> lag(content) OVER versions
