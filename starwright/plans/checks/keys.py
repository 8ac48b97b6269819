"""Key constraint validation across all stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.constraints import repeated_keys, find_unresolved_keys
from starwright.operators.specs import CURRENT
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY, LINE_KEY
from starwright.plans.setup import read_table
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG, STG_ACCOUNT


def key_constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary, unique and foreign key constraint in the warehouse and log tables."""
    accounts, entries, audit_log, error_log, staged_accounts = (
        read_table(spark, data_dir, table)
        for table in (DIM_ACCOUNT, FACT_ENTRY, AUDIT_LOG, ERROR_LOG, STG_ACCOUNT)
    )
    summaries = (
        _check_unique_key(
            STG_ACCOUNT.name, "primary key", staged_accounts, ["gl_string"]
        ),
        _check_unique_key(DIM_ACCOUNT.name, "primary key", accounts, ["account_key"]),
        _check_unique_key(
            DIM_ACCOUNT.name,
            "unique while current",
            accounts.filter(CURRENT),
            ["gl_string"],
        ),
        _check_unique_key(FACT_ENTRY.name, "primary key", entries, ["gl_entry_key"]),
        _check_unique_key(FACT_ENTRY.name, "unique", entries, LINE_KEY),
        _check_foreign_key(FACT_ENTRY.name, entries, accounts, ["account_key"]),
        _check_unique_key(AUDIT_LOG.name, "primary key", audit_log, ["etl_audit_id"]),
        _check_unique_key(AUDIT_LOG.name, "unique", audit_log, ["execution_guid"]),
        _check_unique_key(
            ERROR_LOG.name, "primary key", error_log, ["etl_error_log_id"]
        ),
        _check_foreign_key(ERROR_LOG.name, error_log, audit_log, ["execution_guid"]),
    )
    return reduce(DataFrame.union, summaries).withColumn(
        "holds", F.col("violating_rows") == 0
    )


def _check_unique_key(
    table_name: str, constraint_type: str, df: DataFrame, key: list[str]
) -> DataFrame:
    return _summarize_violations(
        table_name, constraint_type, key, repeated_keys(df, key)
    )


def _check_foreign_key(
    table_name: str, child_df: DataFrame, parent_df: DataFrame, key: list[str]
) -> DataFrame:
    return _summarize_violations(
        table_name, "foreign key", key, find_unresolved_keys(child_df, parent_df, key)
    )


def _summarize_violations(
    table_name: str, constraint_type: str, key: list[str], violations: DataFrame
) -> DataFrame:
    return violations.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(constraint_type).alias("rule"),
        F.lit(",".join(key)).alias("key_columns"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("violating_rows"),
    )
