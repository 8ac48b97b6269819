WITH points AS (
    SELECT
        replace(gl_string, '-', '00') AS account,
        source_record_date AS changed,
        coalesce(COLUMNS(['account_name', 'owner_email', 'account_type']), 'unknown'),
        coalesce(cost_center, -1) AS cost_center
    FROM account_intermediate
    WHERE gl_string IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, changed ORDER BY source_record_id DESC) = 1
), starts AS (
    SELECT *
    FROM points
    QUALIFY (account_name, owner_email, account_type, cost_center) IS DISTINCT FROM
        lag((account_name, owner_email, account_type, cost_center)) OVER (PARTITION BY account ORDER BY changed)
)
SELECT
    account AS gl_string,
    (row_number() OVER history)::INTEGER AS version_no,
    account_name, owner_email, account_type, cost_center,
    changed AS effective_start_datetime,
    strftime(lead(changed, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S') AS effective_end_datetime,
    lead(changed) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY account ORDER BY changed)
