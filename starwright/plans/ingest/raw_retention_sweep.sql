WITH versions AS (
    SELECT *, lead(arrived_datetime) OVER file AS replaced
    FROM file_arrivals
    WINDOW file AS (PARTITION BY sender, file_name ORDER BY arrived_datetime, arrival_id)
)
SELECT
    arrival_id,
    CASE
        WHEN arrived_datetime < TIMESTAMP '2025-07-01' - INTERVAL 90 DAY THEN 'expire_age'
        WHEN replaced < TIMESTAMP '2025-07-01' - INTERVAL 30 DAY THEN 'expire_replaced'
        ELSE 'keep'
    END AS action,
    replaced IS NULL AS is_latest,
    strlen(content) AS bytes
FROM versions
