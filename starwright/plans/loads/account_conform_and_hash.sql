WITH cleaned AS (
    SELECT DISTINCT
        source_record_id,
        coalesce(replace(gl_string, '-', '00'), 'unknown') AS gl_string,
        coalesce(COLUMNS(['account_name', 'owner_email', 'account_type']), 'unknown'),
        coalesce(cost_center, -1) AS cost_center
    FROM account_intermediate
)
SELECT
    *,
    sha256(gl_string) AS nk_hash,
    sha256(account_name || '|' || owner_email) AS type1_hash,
    sha256(account_type || '|' || cost_center) AS type2_hash
FROM cleaned
