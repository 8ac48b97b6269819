WITH pages AS (
    SELECT response_id, json_extract(try_cast(body AS JSON), '$.items[*]') AS items
    FROM api_responses
    WHERE http_status = 200
), payees AS (
    SELECT
        json_extract_string(item, '$.payee_no') AS payee_no,
        CASE WHEN json_type(item, '$.address.country') = 'VARCHAR' THEN item ->> '$.address.country' END AS country
    FROM (SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM pages)
    WHERE json_type(item, '$.payee_no') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY payee_no ORDER BY response_id DESC, place DESC) = 1
)
SELECT
    date_trunc('quarter', posted_datetime)::DATE AS quarter,
    coalesce(country, 'unknown') AS country,
    coalesce(account_type, 'unknown') AS account_type,
    count(*) AS line_count,
    count(DISTINCT payee_no) AS payee_count,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM fact_gl_entry LEFT JOIN dim_chart_of_accounts USING (account_key) LEFT JOIN payees USING (payee_no)
WHERE amount > 0 AND payee_no <> 'UNKNOWN'
GROUP BY ALL
