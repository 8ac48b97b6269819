SELECT gl_entry_key, min(gl_entry_key) OVER (PARTITION BY journal_no, line_no) AS kept_key, journal_no, line_no, amount
FROM fact_gl_entry
QUALIFY gl_entry_key <> kept_key
