"""Backfill the account dimension after an outage."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.columns import or_default
from starwright.functions.times import day_of, now
from starwright.operators.actions import ActionCounts
from starwright.operators.replay import replay_loads
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT, END, LOADED, START
from starwright.plans.ledger import ACCOUNTS, DIM_ACCOUNT, get_latest_accounts
from starwright.plans.loads.accounts import (
    LOAD_ACCOUNTS,
    PACKAGE,
    read_account_versions,
)
from starwright.plans.setup import (
    quarantine,
    quarantine_incomplete,
    create_sandbox_warehouse,
)
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, LANDED
from starwright.sources.table import Table
from starwright.storage.scratch import materialize_and_measure
from starwright.storage.warehouse import Transaction, Warehouse

# Each day's landed data is loaded at 02:00 the next day.
LOAD_DELAY = timedelta(days=1, hours=2)

APPLIED_DAYS = Table(
    "admin/dim_account_applied_days",
    landed_date="date",
    load_datetime="timestamp_ntz",
    inserted="bigint",
    updated="bigint",
)
APPLIED_CHANGES = Table(
    "admin/dim_account_applied_changes", **ACCOUNT_FEED.types_of(CHANGE_ID)
)


def catch_up(
    warehouse: Warehouse, days_at_once: int = 31, today: date | None = None
) -> list[date]:
    """Apply pending daily batches from before `today` in order, using their scheduled load times; return their dates.

    Up to `days_at_once` days are replayed in one pass over the dimension and committed atomically with their
    `APPLIED_DAYS` rows, so a restart never reapplies a day or sees a partially applied one. Late-arriving changes
    for an already applied day are quarantined.
    """
    snapshot = warehouse.snapshot()
    landed_date = day_of(LANDED).alias("landed_date")
    dates_df = (
        snapshot.read(ACCOUNT_FEED)
        .filter(landed_date < (today or now().date()))
        .select(landed_date)
        .distinct()
    )
    days = (
        dates_df.join(snapshot.read(APPLIED_DAYS), "landed_date", "left")
        .select("landed_date", LOADED)
        .collect()
    )
    pending_days = sorted(day for day, loaded_at in days if loaded_at is None)
    if len(pending_days) < len(days):
        Procedure("dbo.usp_quarantine_late_accounts", _quarantine_late_arrivals).run(
            warehouse, PACKAGE
        )
    for offset in range(0, len(pending_days), days_at_once):
        apply_days = partial(
            _apply_days, days=pending_days[offset : offset + days_at_once]
        )
        Procedure(LOAD_ACCOUNTS.name, apply_days).run(warehouse, PACKAGE)
    return pending_days


def _quarantine_late_arrivals(transaction: Transaction, at: datetime) -> ActionCounts:
    feed_df = transaction.read(ACCOUNT_FEED).withColumn("landed_date", day_of(LANDED))
    candidates_df = salted_join(
        feed_df, transaction.read(APPLIED_DAYS), ["landed_date"], "left_semi"
    )
    late_df = salted_join(
        candidates_df,
        transaction.read(APPLIED_CHANGES),
        [CHANGE_ID],
        "left_anti",
        probe=feed_df,
    )
    return ActionCounts(
        inserted=quarantine(
            transaction, ACCOUNT_FEED, late_df, F.lit("its day was already applied")
        )
    )


def _load_time(landed_date: Column) -> Column:
    return landed_date.cast("timestamp_ntz") + F.lit(LOAD_DELAY)


def _apply_days(
    transaction: Transaction, at: datetime, days: list[date]
) -> ActionCounts:
    feed_df = transaction.read(ACCOUNT_FEED).filter(
        day_of(LANDED).between(days[0], days[-1]) & day_of(LANDED).isin(days)
    )
    quarantine_incomplete(transaction, ACCOUNT_FEED, feed_df, ["gl_string"])
    transaction.append(APPLIED_CHANGES, feed_df.select(CHANGE_ID).distinct())
    batches_df = get_latest_accounts(
        feed_df.withColumn(LOADED, _load_time(day_of(LANDED))), per=[LOADED]
    )
    first_load_time = datetime.combine(days[0], time()) + LOAD_DELAY
    dimension_df, counts_df = replay_loads(
        transaction.read(DIM_ACCOUNT), batches_df, ACCOUNTS, first_load_time
    )
    transaction.replace(DIM_ACCOUNT, dimension_df)

    dates_df = transaction.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(days)).alias("landed_date")
    )
    applied_days_df, totals = materialize_and_measure(
        dates_df.withColumn(LOADED, _load_time(F.col("landed_date")))
        .join(counts_df, LOADED, "left")
        .fillna(0),
        inserted=or_default(F.sum("inserted"), 0),
        updated=or_default(F.sum("updated"), 0),
    )
    transaction.append(APPLIED_DAYS, applied_days_df)
    return ActionCounts(**totals)


def dim_account_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after applying every missed daily batch in order."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    catch_up(warehouse, today=date.max)
    return read_account_versions(warehouse).select(
        *ACCOUNTS.attributes, START, END, CURRENT
    )
