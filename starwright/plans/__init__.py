"""General ledger warehouse jobs, built from the generic operators.

A job takes a `Warehouse` or DataFrames. Functions that take `(spark, data_dir)` are predefined queries: they run
a job on a directory of input tables or on a warehouse and return the result without modifying either.
Where a `.sql` file of the same name exists, it is an independent reference implementation in DuckDB SQL,
and the tests compare the two results.
"""
