"""Data marts built on the ledger star schema."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.columns import sum_money, or_default, named_struct
from starwright.functions.times import period_start
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import enforce_constraints
from starwright.operators.dedup import get_latest_records
from starwright.operators.keys import UNKNOWN_KEY, UNKNOWN_TEXT, unknown_value
from starwright.operators.reconcile import distinct_sketch, find_total_mismatches
from starwright.operators.sizing import broadcast_if_narrow
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT
from starwright.plans.ingest.api import get_latest_payees
from starwright.plans.ledger import (
    DIM_ACCOUNT,
    FACT_ENTRY,
    LOAD_TIME,
    MISSING_PLACEHOLDER,
)
from starwright.plans.setup import read_table, create_sandbox_warehouse
from starwright.sources.schemas import API_RESPONSES
from starwright.sources.table import Table
from starwright.storage.warehouse import Transaction

PACKAGE = "pkg_mart_ledger"

LEDGER_MONTHLY = Table(
    "serving/mart_ledger_monthly",
    month="date",
    account_type="string",
    cost_center="int",
    line_count="bigint",
    journal_count="bigint",
    debit="decimal(28,2)",
    credit="decimal(28,2)",
    net="decimal(28,2)",
)
ACCOUNT_BALANCES = Table(
    "serving/mart_account_balances",
    gl_string="string",
    month="date",
    line_count="bigint",
    movement="decimal(28,2)",
    closing_balance="decimal(28,2)",
)


def posted_month() -> Column:
    """Return the first day of the month in which a line was posted."""
    return period_start("posted_datetime").alias("month")


def select_control_measures(lines: DataFrame) -> DataFrame:
    """Select the measures that must reconcile across layers: a `line_count` of one and the `amount`."""
    return lines.select(F.lit(1).cast("bigint").alias("line_count"), "amount")


def with_account_attributes(
    lines: DataFrame, dim_df: DataFrame, *attributes: str
) -> DataFrame:
    """Add attributes from the account version each line references, defaulting to the unknown member's values."""
    versions = broadcast_if_narrow(dim_df.select("account_key", *attributes))
    enriched_df = salted_join(lines, versions, ["account_key"], "left")
    defaults = {
        name: unknown_value(dim_df.schema[name].dataType) for name in attributes
    }
    return enriched_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def aggregate_ledger_monthly(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Aggregate monthly debits and credits by the account type and cost center in effect at posting time."""
    lines = fact_df.select(posted_month(), "account_key", "journal_no", "amount")
    group_keys = ["month", "account_type", "cost_center"]
    amount = F.col("amount")
    # The distinct count shuffles a row per journal. Amounts go in separate rows to pre-aggregate before the shuffle.
    split_rows = F.array(
        named_struct(is_line=F.lit(True), journal_no=F.lit(None), amount=amount),
        named_struct(is_line=F.lit(False), journal_no="journal_no", amount=F.lit(None)),
    )
    return (
        with_account_attributes(lines, dim_df, "account_type", "cost_center")
        .select(*group_keys, F.inline(split_rows))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_line").alias("line_count"),
            F.count_distinct("journal_no").alias("journal_count"),
            sum_money(F.when(amount > 0, amount)).alias("debit"),
            sum_money(F.when(amount < 0, -amount)).alias("credit"),
            sum_money(amount).alias("net"),
        )
    )


def _publish_ledger_monthly(
    transaction: Transaction, at: datetime, afresh: bool
) -> ActionCounts:
    """Recompute the months whose fact partitions changed since the last run, or all months on a full refresh."""
    months = transaction.take_changed_partitions(FACT_ENTRY, LEDGER_MONTHLY.name)
    months = None if afresh else months
    if months == set():
        return ActionCounts()
    in_scope = (
        F.lit(True)
        if months is None
        else or_default(F.col("month").cast("string").isin(*months), False)
    )
    fact_df = transaction.read(FACT_ENTRY, months)
    observation = Observation()
    unchanged_df = transaction.read(LEDGER_MONTHLY).filter(~in_scope)
    mart_df = aggregate_ledger_monthly(
        fact_df, transaction.read(DIM_ACCOUNT)
    ).unionByName(unchanged_df)
    transaction.replace(
        LEDGER_MONTHLY,
        mart_df.observe(observation, F.count_if(in_scope).alias("cells")),
    )
    totals = (
        transaction.read(LEDGER_MONTHLY)
        .filter(in_scope)
        .select("line_count", F.col("net").alias("amount"))
    )
    enforce_constraints(
        {
            "mart totals that differ from the fact": find_total_mismatches(
                totals, select_control_measures(fact_df)
            )
        }
    )
    return ActionCounts(inserted=observation.get["cells"])


PUBLISH_LEDGER_MART = Procedure(
    "dbo.usp_load_mart_ledger", partial(_publish_ledger_monthly, afresh=True)
)
REFRESH_LEDGER_MART = Procedure(
    PUBLISH_LEDGER_MART.name, partial(_publish_ledger_monthly, afresh=False)
)


def compute_account_balances(fact_df: DataFrame, last_month: date) -> DataFrame:
    """Compute each account's movement and closing balance for every month from its first posting to `last_month`."""
    cutoff = F.add_months(F.lit(last_month.replace(day=1)), 1)
    activity = (
        fact_df.filter(F.col("posted_datetime") < cutoff.cast("timestamp_ntz"))
        .groupBy("gl_string", posted_month().alias("active_month"))
        .agg(F.count("*").alias("line_count"), sum_money("amount").alias("movement"))
    )
    # Window partitions stay small, at one row per month. Balances are forward-filled into months with no activity.
    window = Window.partitionBy("gl_string").orderBy("active_month")
    next_active = F.coalesce(F.lead("active_month").over(window), cutoff)
    balances = activity.withColumns(
        {"closing_balance": F.sum("movement").over(window), "next_active": next_active}
    )
    months = F.sequence(
        "active_month", F.add_months("next_active", -1), F.expr("INTERVAL 1 MONTH")
    )
    is_active = F.col("month") == F.col("active_month")
    filled_df = balances.withColumn("month", F.explode(months))
    activity_columns = {
        name: F.when(is_active, F.col(name)).otherwise(0)
        for name in ("line_count", "movement")
    }
    return filled_df.withColumns(activity_columns)


def _publish_account_balances(transaction: Transaction, at: datetime) -> ActionCounts:
    """Publish the balance snapshot through the last complete month before the load time."""
    balances = compute_account_balances(
        transaction.read(FACT_ENTRY), at.date().replace(day=1) - timedelta(days=1)
    )
    return ActionCounts(inserted=transaction.replace(ACCOUNT_BALANCES, balances))


PUBLISH_BALANCES = Procedure(
    "dbo.usp_load_mart_account_balances", _publish_account_balances
)


def mart_ledger_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ledger mart, which is published only if its totals reconcile with the fact table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    PUBLISH_LEDGER_MART.run(warehouse, PACKAGE, at=LOAD_TIME)
    return warehouse.read(LEDGER_MONTHLY)


def mart_account_balances(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Return each account's monthly movement and closing balance, including months with no activity."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FACT_ENTRY])
    PUBLISH_BALANCES.run(warehouse, PACKAGE, at=at)
    return warehouse.read(ACCOUNT_BALANCES)


def mart_ledger_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly amounts by the account's cost center at posting time (as-was) and its current one (as-is)."""
    versions = read_table(spark, data_dir, DIM_ACCOUNT).select(
        "account_key", "gl_string", "cost_center", CURRENT
    )
    current_versions = get_latest_records(
        versions.filter(CURRENT), ["gl_string"], ["account_key"]
    )
    current_cost_centers = current_versions.selectExpr(
        "gl_string", "cost_center AS current_cost_center"
    )
    cost_center_mapping = salted_join(
        versions, current_cost_centers, ["gl_string"], "left"
    ).drop("gl_string", CURRENT)
    totals = (
        read_table(spark, data_dir, FACT_ENTRY)
        .groupBy("account_key", F.year("posted_datetime").alias("year"))
        .agg(F.count("*").alias("line_count"), F.sum("amount").alias("amount"))
    )
    as_was = or_default("cost_center", UNKNOWN_KEY)
    return (
        totals.join(cost_center_mapping, "account_key", "left")
        .withColumns(
            {
                "posted_cost_center": as_was,
                "current_cost_center": F.coalesce("current_cost_center", as_was),
            }
        )
        .groupBy("year", "posted_cost_center", "current_cost_center")
        .agg(
            F.sum("line_count").alias("line_count"), sum_money("amount").alias("amount")
        )
    )


def mart_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debits by quarter, account type and the payee's latest country reported by the API."""
    spend = read_table(spark, data_dir, FACT_ENTRY).filter(
        (F.col("amount") > 0) & (F.col("payee_no") != MISSING_PLACEHOLDER)
    )
    quarter = period_start("posted_datetime", "quarter").alias("quarter")
    lines = spend.select(quarter, "account_key", "payee_no", "amount")
    payee_totals = (
        with_account_attributes(
            lines, read_table(spark, data_dir, DIM_ACCOUNT), "account_type"
        )
        .groupBy("payee_no", "quarter", "account_type")
        .agg(F.count("*").alias("line_count"), F.sum("amount").alias("amount"))
    )
    return (
        payee_totals.join(
            get_latest_payees(read_table(spark, data_dir, API_RESPONSES), "country"),
            "payee_no",
            "left",
        )
        .groupBy(
            "quarter",
            or_default("country", UNKNOWN_TEXT).alias("country"),
            "account_type",
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("payee_count"),
            sum_money("amount").alias("amount"),
        )
    )


def mart_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active accounts, journals and payees per month, quarter and year.

    Distinct counts are not additive, but HLL sketches can be merged, so the fact table is scanned once, by month.
    """
    distinct_columns = {
        "account_estimate": F.nullif("gl_string", F.lit(MISSING_PLACEHOLDER)),
        "journal_estimate": F.col("journal_no"),
        "payee_estimate": F.nullif("payee_no", F.lit(MISSING_PLACEHOLDER)),
    }
    sketches = (
        distinct_sketch(column).alias(name) for name, column in distinct_columns.items()
    )
    fact_df = read_table(spark, data_dir, FACT_ENTRY)
    monthly_sketches = fact_df.groupBy(posted_month()).agg(
        F.count("*").alias("line_count"), *sketches
    )
    grains = ("month", "quarter", "year")
    periods = (
        named_struct(grain=F.lit(grain), period_start=period_start("month", grain))
        for grain in grains
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_columns
    )
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )
