SELECT
    l_orderkey, l_linenumber, l_quantity,
    o_orderdate::DATE AS order_date,
    coalesce(c_name, 'unknown') AS customer_name,
    coalesce(p_name, 'unknown') AS part_name,
    coalesce(s_name, 'unknown') AS supplier_name,
    (c_custkey IS NULL)::INTEGER + (p_partkey IS NULL)::INTEGER + (s_suppkey IS NULL)::INTEGER AS unknown_keys
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
