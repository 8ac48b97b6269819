-- A chain with more loads than the registry has must contain a cycle.
WITH RECURSIVE loads AS (
    FROM etl_config WHERE is_active
), edges AS (
    SELECT waiting.etl_config_id AS waiting_id, awaited.etl_config_id AS awaited_id
    FROM loads AS waiting JOIN loads AS awaited ON list_contains(waiting.depends_on, awaited.package_name)
), chains (etl_config_id, length) AS (
    SELECT etl_config_id, 1 FROM loads
    UNION
    SELECT waiting_id, length + 1
    FROM chains JOIN edges ON awaited_id = etl_config_id
    WHERE length <= (SELECT count(*) FROM loads)
), longest AS (
    SELECT etl_config_id, max(length) AS length, max(length) > count(*) OVER () AS blocked
    FROM chains
    GROUP BY etl_config_id
)
SELECT
    etl_config_id, package_name,
    (SELECT count(*) FROM edges WHERE waiting_id = etl_config_id)::INTEGER AS waits_for,
    CASE WHEN NOT blocked THEN length END AS wave,
    blocked
FROM loads JOIN longest USING (etl_config_id)
