WITH today AS (
    SELECT gl_string, arg_max(cost_center, account_key) AS cost_center
    FROM dim_chart_of_accounts
    WHERE is_current
    GROUP BY gl_string
)
SELECT
    year(posted_datetime)::INTEGER AS year,
    coalesce(posted.cost_center, -1) AS posted_cost_center,
    coalesce(today.cost_center, posted.cost_center, -1) AS current_cost_center,
    count(*) AS line_count,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM fact_gl_entry
LEFT JOIN dim_chart_of_accounts AS posted USING (account_key)
LEFT JOIN today ON today.gl_string = posted.gl_string
GROUP BY ALL
