"""Run nightly incremental loads on a warehouse with existing history, from landed changes through to the mart.

Late-arriving changes are always applied, unless a newer change for the same key already arrived. Accounts are
versioned as they change, and each line references the version that was valid at its posting time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.columns import all_not_null
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.plans.ingest.extracts import advance_watermark
from starwright.plans.ledger import (
    ALL_ACCOUNTS,
    DAY_END,
    DIM_ACCOUNT,
    FACT_ENTRY,
    LOAD_TIME,
    REQUIRED_LINE_COLUMNS,
)
from starwright.plans.loads.accounts import load_accounts
from starwright.plans.loads.entries import (
    load_lines,
    reconcile_lines,
    consume_staged_lines,
)
from starwright.plans.loads.refresh import STAGING_LOADERS, STAGING, refresh
from starwright.plans.marts.ledger import REFRESH_LEDGER_MART
from starwright.plans.setup import raw_table_for, create_sandbox_warehouse
from starwright.sources.extract import landed_between, next_watermark
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, ENTRY_FEED, STG_ACCOUNT
from starwright.sources.table import Table
from starwright.storage.warehouse import Transaction, Warehouse

# Required columns for each feed. Changes with a null in any of them are quarantined.
FEEDS = {ACCOUNT_FEED: ["gl_string"], ENTRY_FEED: REQUIRED_LINE_COLUMNS}

CHANGE_OUTCOMES = Table(
    "admin/change_outcomes",
    load_datetime="timestamp_ntz",
    feed="string",
    applied="bigint",
    superseded="bigint",
    quarantined="bigint",
)


def run_night(
    warehouse: Warehouse,
    night: str,
    at: datetime | None = None,
    landed: Column | None = None,
) -> list[str]:
    """Load the landing tables, optionally filtered by `landed`, as batch `night`. Resumable like `refresh`."""
    steps = (
        Procedure(
            "night.raw",
            partial(_land, landed=F.lit(True) if landed is None else landed),
        ),
        Procedure("night.staging", _stage),
        Procedure("night.dimension", _load_dimension),
        Procedure("night.fact", _load_fact),
        Procedure("night.serving", REFRESH_LEDGER_MART.load),
    )
    return refresh(warehouse, night, at, steps)


def replay_nightly_loads(warehouse: Warehouse, cutoffs: Sequence[datetime]) -> None:
    """Backfill by running one nightly load per midnight cutoff. The final load includes all remaining rows."""
    for start, end, cutoff in zip(
        [None, *cutoffs[:-1]], [*cutoffs[:-1], None], cutoffs, strict=True
    ):
        run_night(
            warehouse,
            cutoff.date().isoformat(),
            cutoff + (LOAD_TIME - DAY_END),
            landed_between(start, end),
        )


def _land(transaction: Transaction, at: datetime, landed: Column) -> ActionCounts:
    counts = ActionCounts()
    for feed in FEEDS:
        observation = Observation()
        landed_df = (
            transaction.read(feed)
            .filter(landed)
            .observe(observation, next_watermark().alias("mark"))
        )
        if row_count := transaction.append(raw_table_for(feed), landed_df):
            advance_watermark(transaction, feed, observation.get["mark"])
            counts += ActionCounts(inserted=row_count)
    return counts


def _stage(transaction: Transaction, at: datetime) -> ActionCounts:
    counts = ActionCounts()
    outcomes_df = CHANGE_OUTCOMES.empty(transaction.spark)
    for feed, required_columns in FEEDS.items():
        unread_df = transaction.take_unread(raw_table_for(feed), STAGING)
        counts += (staged_counts := STAGING_LOADERS[feed](transaction, unread_df))
        changes_df = unread_df.select(
            CHANGE_ID, all_not_null(required_columns).alias("usable")
        ).distinct()
        is_valid = F.col("usable")
        applied_count = F.lit(staged_counts.inserted + staged_counts.updated)
        summary_df = changes_df.agg(
            moment(at),
            F.lit(feed.name),
            applied_count,
            F.count_if(is_valid) - applied_count,
            F.count_if(~is_valid),
        )
        outcomes_df = outcomes_df.union(summary_df)
    transaction.append(CHANGE_OUTCOMES, outcomes_df)
    return counts


def _load_dimension(transaction: Transaction, at: datetime) -> ActionCounts:
    feed_df = transaction.take_unread(raw_table_for(ACCOUNT_FEED), DIM_ACCOUNT.name)
    return load_accounts(transaction, feed_df, at, ALL_ACCOUNTS)


def _load_fact(transaction: Transaction, at: datetime) -> ActionCounts:
    lines_df, staged_df = consume_staged_lines(transaction)
    counts = load_lines(transaction, lines_df, staged_df, at)
    reconcile_lines(transaction, lines_df, at)
    return counts


def nightly_delivery_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed changes as three consecutive nightly batches and return the ledger fact."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, [*FEEDS, STG_ACCOUNT, DIM_ACCOUNT, FACT_ENTRY]
    )
    replay_nightly_loads(
        warehouse, [DAY_END - timedelta(days=days) for days in (2, 1, 0)]
    )
    return warehouse.read(FACT_ENTRY)
