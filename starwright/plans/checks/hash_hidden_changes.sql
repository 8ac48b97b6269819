WITH source AS (
    SELECT
        replace(gl_string, '-', '00') AS account, source_record_id,
        [coalesce(account_name, 'unknown'), coalesce(owner_email, 'unknown')] AS type1,
        [coalesce(account_type, 'unknown'), coalesce(cost_center, -1)::VARCHAR] AS type2
    FROM account_intermediate
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY source_record_id DESC) = 1
), matched AS (
    SELECT * FROM dim_chart_of_accounts JOIN source ON account = gl_string
), compared (account_key, hash_column, gl_string, source_record_id, stored_hash, kept, sent) AS (
    SELECT account_key, 'type1_hash', gl_string, source_record_id, type1_hash, [account_name, owner_email], type1
    FROM matched
    UNION ALL
    SELECT account_key, 'type2_hash', gl_string, source_record_id, type2_hash, [account_type, cost_center::TEXT], type2
    FROM matched
    WHERE is_current
)
SELECT
    account_key, hash_column, gl_string, source_record_id,
    if(sha256(array_to_string(kept, '|')) = stored_hash, 'collision', 'stale_hash') AS cause
FROM compared
WHERE sha256(array_to_string(sent, '|')) = stored_hash AND kept <> sent
