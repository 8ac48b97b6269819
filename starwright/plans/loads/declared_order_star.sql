SELECT
    coalesce(n_name, 'unknown') AS nation,
    coalesce(c_mktsegment, 'unknown') AS segment,
    CASE o_orderstatus WHEN 'O' THEN 'open' WHEN 'P' THEN 'partial' WHEN 'F' THEN 'filled' ELSE 'UNKNOWN' END AS status,
    count(*) AS orders,
    coalesce(sum(o_totalprice::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS price
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY ALL
