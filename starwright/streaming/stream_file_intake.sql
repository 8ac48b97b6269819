SELECT
    sha256(content) AS sha256,
    strlen(content) AS bytes,
    first(arrival_id ORDER BY arrived_datetime, arrival_id) AS first_arrival_id,
    count(*) - 1 AS replays,
    max(arrived_datetime) AS last_arrived
FROM file_arrivals
WHERE lower(declared_sha256) = sha256(content)
GROUP BY ALL
