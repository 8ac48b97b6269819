"""Load landed data through the raw, staging, core and serving layers in a single job.

Each step incrementally processes the previous step's output, so a batch's cost scales with the data it changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Load, Procedure
from starwright.operators.actions import ActionCounts
from starwright.operators.lookup import lookup_current
from starwright.plans.ledger import (
    ALL_ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    LOAD_TIME,
    conform_lines,
    prepare_staged_accounts,
)
from starwright.plans.loads.accounts import stage_accounts
from starwright.plans.loads.entries import (
    reconcile_lines,
    stage_entries,
    consume_staged_lines,
)
from starwright.plans.marts.ledger import LEDGER_MONTHLY, REFRESH_LEDGER_MART
from starwright.plans.setup import raw_table_for, create_sandbox_warehouse
from starwright.session import run_concurrently
from starwright.sources.schemas import ACCOUNT_FEED, ENTRY_FEED, STG_ACCOUNT
from starwright.storage.loading import load_dimension, load_fact
from starwright.storage.warehouse import Transaction, Warehouse

PACKAGE = "pkg_warehouse_refresh"

# Consumer name under which staging tracks its read offset in the raw layer.
STAGING = "staging"
STAGING_LOADERS = {ACCOUNT_FEED: stage_accounts, ENTRY_FEED: stage_entries}


def _land(transaction: Transaction, at: datetime) -> ActionCounts:
    tasks = (
        partial(transaction.append, raw_table_for(feed), transaction.read(feed))
        for feed in STAGING_LOADERS
    )
    return ActionCounts(inserted=sum(run_concurrently(transaction.spark, *tasks)))


def _stage(transaction: Transaction, at: datetime) -> ActionCounts:
    unread_dfs = {
        feed: transaction.take_unread(raw_table_for(feed), STAGING)
        for feed in STAGING_LOADERS
    }
    tasks = (
        partial(loader, transaction, unread_dfs[feed])
        for feed, loader in STAGING_LOADERS.items()
    )
    return sum(run_concurrently(transaction.spark, *tasks), ActionCounts())


def _load_dimension(transaction: Transaction, at: datetime) -> ActionCounts:
    return load_dimension(
        transaction,
        ALL_ACCOUNTS,
        prepare_staged_accounts(transaction.read(STG_ACCOUNT)),
        at,
    )


def _load_fact(transaction: Transaction, at: datetime) -> ActionCounts:
    """Load the newly staged lines and reconcile them against the fact before committing.

    Lines resolve to their account's current version because the first version is only valid from the initial
    load, which runs after the lines in that batch were posted.
    """
    lines_df, staged_df = consume_staged_lines(transaction)

    def with_account_keys(changes_df: DataFrame) -> DataFrame:
        lookup_input_df = changes_df.withColumn(
            "gl_string", F.when(F.col("has_account"), F.col("gl_string"))
        )
        return conform_lines(
            lookup_current(
                lookup_input_df,
                transaction.read(DIM_ACCOUNT),
                ALL_ACCOUNTS,
                probe=staged_df,
            )
        )

    counts = load_fact(transaction, ENTRIES, lines_df, at, with_account_keys)
    reconcile_lines(transaction, lines_df, at)
    return counts


STEPS = (
    Procedure("refresh.raw", _land),
    Procedure("refresh.staging", _stage),
    Procedure("refresh.dimension", _load_dimension),
    Procedure("refresh.fact", _load_fact),
    Procedure("refresh.serving", REFRESH_LEDGER_MART.load),
)


def refresh(
    warehouse: Warehouse,
    delivery: str,
    at: datetime | None = None,
    steps: Sequence[Procedure] = STEPS,
) -> list[str]:
    """Load the landing tables through all layers, one audited step each, and return the names of the steps that ran.

    `delivery` identifies the batch, for example by its date. Each step commits a checkpoint for the batch, so
    rerunning it, or any earlier batch, resumes at the first incomplete step.
    """
    bookmark = f"steps done for delivery {delivery}"
    completed_count = warehouse.snapshot().bookmarks.get(bookmark, 0)
    for step_number, step in enumerate(steps[completed_count:], completed_count + 1):
        Procedure(step.name, _with_checkpoint(step.load, bookmark, step_number)).run(
            warehouse, PACKAGE, at=at
        )
    return [step.name for step in steps[completed_count:]]


def _with_checkpoint(load: Load, bookmark: str, step_number: int) -> Load:
    def load_with_checkpoint(transaction: Transaction, at: datetime) -> ActionCounts:
        transaction.bookmarks[bookmark] = step_number
        return load(transaction, at)

    return load_with_checkpoint


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the landed extracts, starting with an empty core layer; return the monthly ledger mart."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, [ACCOUNT_FEED, ENTRY_FEED, STG_ACCOUNT]
    )
    refresh(warehouse, LOAD_TIME.date().isoformat(), LOAD_TIME)
    mart_df = warehouse.read(LEDGER_MONTHLY)
    return mart_df.select(
        "month",
        "account_type",
        "cost_center",
        "line_count",
        F.col("net").alias("amount"),
    )
