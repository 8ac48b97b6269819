WITH lines AS (
    SELECT DISTINCT journal_no, line_no, sha256(journal_no || '|' || line_no) AS nk_hash FROM gl_entry_intermediate
)
SELECT
    *, (SELECT greatest(max(gl_entry_key), 0) FROM fact_gl_entry) + row_number() OVER (ORDER BY nk_hash) AS gl_entry_key
FROM lines ANTI JOIN fact_gl_entry USING (nk_hash)
WHERE nk_hash IS NOT NULL
