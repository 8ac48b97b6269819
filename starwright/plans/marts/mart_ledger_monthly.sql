SELECT
    date_trunc('month', posted_datetime)::DATE AS month,
    coalesce(account_type, 'unknown') AS account_type,
    coalesce(cost_center, -1) AS cost_center,
    count(*) AS line_count,
    count(DISTINCT journal_no) AS journal_count,
    sum(greatest(amount, 0))::DECIMAL(28, 2) AS debit,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS credit,
    sum(amount)::DECIMAL(28, 2) AS net
FROM fact_gl_entry LEFT JOIN dim_chart_of_accounts USING (account_key)
GROUP BY ALL
