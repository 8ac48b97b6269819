"""Point-in-time snapshots and hierarchy views of the chart of accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import MONEY_TOTAL_TYPE, sum_money, or_default
from starwright.operators.dedup import get_latest_records
from starwright.operators.hierarchy import flatten, roll_up
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.skew import apply_per_key
from starwright.operators.specs import END, START
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY, normalize_account_number
from starwright.plans.setup import read_table
from starwright.sources.schemas import STG_ACCOUNT
from starwright.storage.scratch import materialize


def dim_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 2, 1),
    last_month: date = date(2025, 7, 1),
) -> DataFrame:
    """Return a snapshot of the account dimension as of the start of each month from `first_month` to `last_month`."""
    months = F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    as_of_ts = F.col("as_of").cast("timestamp_ntz")

    def build_snapshots(versions: DataFrame) -> DataFrame:
        exploded_df = versions.select(F.explode(months).alias("as_of"), "*")
        effective_df = exploded_df.filter(
            (F.col(START) <= as_of_ts) & (as_of_ts < F.col(END))
        ).drop(START, END)
        return get_latest_records(effective_df, ["gl_string", "as_of"], ["account_key"])

    members = read_table(spark, data_dir, DIM_ACCOUNT).filter(
        F.col("account_key") != UNKNOWN_KEY
    )
    history_df = members.select(
        "gl_string",
        "account_key",
        "account_name",
        "account_type",
        "cost_center",
        START,
        END,
    )
    return apply_per_key(history_df, ["gl_string"], build_snapshots)


def account_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root, depth and path in the chart of accounts, flagging broken parent chains."""
    accounts = read_table(spark, data_dir, STG_ACCOUNT).selectExpr(
        "gl_string AS node", "parent_gl_string AS parent"
    )
    return flatten(accounts).withColumnsRenamed(
        {"node": "gl_string", "root": "root_gl_string"}
    )


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's own ledger amount and its rolled-up total including all descendants."""
    lines_by_account = read_table(spark, data_dir, FACT_ENTRY).groupBy(
        F.col("gl_string").alias("cleaned")
    )
    direct_totals = lines_by_account.agg(
        F.count("*").alias("lines"), sum_money("amount").alias("amount")
    )
    accounts = materialize(
        read_table(spark, data_dir, STG_ACCOUNT)
        .withColumn("cleaned", normalize_account_number())
        .join(direct_totals, "cleaned", "left")
        .select(
            F.col("gl_string").alias("node"),
            F.col("parent_gl_string").alias("parent"),
            F.lit(1).cast("bigint").alias("accounts"),
            or_default("lines", 0).alias("lines"),
            or_default("amount", 0).alias("amount"),
        )
    )
    rollup_totals = roll_up(accounts, ["accounts", "lines", "amount"])
    return rollup_totals.join(
        accounts.selectExpr("node", "amount AS own_amount"), "node"
    ).select(
        F.col("node").alias("gl_string"),
        (F.col("accounts") - 1).alias("descendants"),
        "own_amount",
        F.col("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        F.col("lines").alias("total_lines"),
    )
