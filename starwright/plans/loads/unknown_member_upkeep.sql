SELECT p_partkey, p_name, p_brand, p_type, p_size, p_retailprice FROM part WHERE p_partkey <> -1
UNION ALL
SELECT -1, 'unknown', 'unknown', 'unknown', -1, -1
