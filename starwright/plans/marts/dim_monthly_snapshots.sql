SELECT moment::DATE AS as_of, gl_string, account_key, account_name, account_type, cost_center
FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) AS moments (moment)
JOIN dim_chart_of_accounts ON effective_start_datetime <= moment AND moment < effective_end_datetime
WHERE account_key <> -1
QUALIFY account_key = max(account_key) OVER (PARTITION BY moment, gl_string)
