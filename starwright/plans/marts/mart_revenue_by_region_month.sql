SELECT
    coalesce(r_name, 'unknown') AS region,
    date_trunc('month', o_orderdate)::DATE AS month,
    count(*) AS line_count,
    count(DISTINCT l_orderkey) AS order_count,
    coalesce(sum(l_extendedprice * (1 - coalesce(l_discount, 0))), 0) AS revenue
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
