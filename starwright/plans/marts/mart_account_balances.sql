WITH movements AS (
    SELECT gl_string, date_trunc('month', posted_datetime)::DATE AS month, count(*) AS lines, sum(amount) AS total
    FROM fact_gl_entry
    WHERE posted_datetime < '2025-07-01'
    GROUP BY ALL
), calendar AS (
    SELECT gl_string, unnest(generate_series(min(month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM movements
    GROUP BY gl_string
)
SELECT
    gl_string, month,
    coalesce(lines, 0) AS line_count,
    coalesce(total, 0)::DECIMAL(28, 2) AS movement,
    (sum(total) OVER (PARTITION BY gl_string ORDER BY month))::DECIMAL(28, 2) AS closing_balance
FROM calendar LEFT JOIN movements USING (gl_string, month)
