WITH linked AS (
    SELECT
        *,
        row_number() OVER history AS place,
        lag((is_current, effective_end_datetime, account_type, cost_center)) OVER history
            IS DISTINCT FROM (false, effective_start_datetime, account_type, cost_center) AS opens_chain
    FROM dim_chart_of_accounts
    WHERE account_key <> -1
    WINDOW history AS (PARTITION BY gl_string ORDER BY effective_start_datetime, effective_end_datetime, account_key)
), totals AS (
    SELECT account_key, count(*) AS lines, sum(amount) AS amount FROM fact_gl_entry GROUP BY ALL
), chained AS (
    SELECT
        linked.*,
        coalesce(lines, 0) AS lines,
        coalesce(amount, 0) AS amount,
        count(*) FILTER (opens_chain) OVER (PARTITION BY gl_string ORDER BY place) AS chain
    FROM linked LEFT JOIN totals USING (account_key)
)
SELECT
    arg_max(account_key, place) AS account_key,
    gl_string,
    min(effective_start_datetime) AS effective_start_datetime,
    arg_max(is_current, place) AS is_current,
    count(*) - 1 AS removed_versions,
    (sum(lines) - arg_max(lines, place))::BIGINT AS moved_lines,
    sum(lines)::BIGINT AS line_count,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM chained
GROUP BY gl_string, chain
