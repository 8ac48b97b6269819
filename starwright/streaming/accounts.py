"""Streaming jobs that maintain the chart of accounts from a change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.actions import ActionCounts, count_actions
from starwright.operators.dedup import deduplicate_by_id
from starwright.operators.history import build_history
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT, END, START
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    account_changes,
    with_end_as_text,
)
from starwright.plans.setup import (
    quarantine_incomplete,
    quarantine_table_for,
    create_sandbox_warehouse,
)
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, CHANGE_TIME, STG_ACCOUNT
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction, Warehouse
from starwright.streaming.merging import (
    filter_newer_than_stored,
    upsert_with_surrogate_keys,
)
from starwright.streaming.runner import StreamJob

VERSION_KEY = ["gl_string", START]
VERSION_VALUES = [END, CURRENT, *ACCOUNTS.type1, *ACCOUNTS.type2]

LIVE_STAGING = KeyedTable(
    STG_ACCOUNT.at("staging/stg_account_live", source_record_id="bigint"), ["gl_string"]
)
LIVE_DIMENSION = KeyedTable(
    Table(
        "core/dim_account_live",
        **DIM_ACCOUNT.types_of(ACCOUNTS.key, *VERSION_KEY, *VERSION_VALUES),
    ),
    VERSION_KEY,
)
SEEN_CHANGES = Table(
    "staging/account_changes",
    **ACCOUNTS.attributes,
    **ACCOUNT_FEED.types_of(CHANGE_TIME, CHANGE_ID),
)


def initialize_live_staging(warehouse: Warehouse) -> None:
    """Seed the live staging table from the batch-loaded one if it does not exist yet."""
    with warehouse.transaction() as transaction:
        _seed_staging(transaction)


def _seed_staging(transaction: Transaction) -> None:
    if not transaction.has(LIVE_STAGING.base):
        transaction.point(LIVE_STAGING.base, transaction.folders(STG_ACCOUNT))


def _merge_staging(transaction: Transaction, feed: DataFrame) -> ActionCounts:
    _seed_staging(transaction)
    quarantine_incomplete(transaction, ACCOUNT_FEED, feed, ["gl_string"])
    changes = LIVE_STAGING.base.conform(feed.filter(F.col("gl_string").isNotNull()))
    upserts = filter_newer_than_stored(transaction, LIVE_STAGING, changes)
    return count_actions(upserts, partial(LIVE_STAGING.upsert, transaction))


def _update_history(transaction: Transaction, changes: DataFrame) -> ActionCounts:
    """Rebuild the history of the accounts in the batch and upsert the versions that changed.

    A late change can split a version, shift its start time or make it redundant, so all changes are retained.
    """
    transaction.append(
        SEEN_CHANGES, deduplicate_by_id(SEEN_CHANGES.conform(changes), CHANGE_ID)
    )
    affected_keys = transaction.written(SEEN_CHANGES).select("gl_string").distinct()
    change_log = salted_join(
        transaction.read(SEEN_CHANGES), affected_keys, ["gl_string"], "left_semi"
    )
    values = F.struct(*VERSION_VALUES)
    rebuilt = build_history(change_log, ACCOUNTS, CHANGE_TIME, CHANGE_ID).select(
        *VERSION_KEY, values.alias("new")
    )
    existing = LIVE_DIMENSION.read(transaction, affected_keys).select(
        *VERSION_KEY, ACCOUNTS.key, values.alias("old")
    )
    diff = materialize(
        rebuilt.join(existing, VERSION_KEY, "full")
        .filter("new IS DISTINCT FROM old")
        .drop("old")
    )
    is_deleted = F.col("new").isNull()
    upserts = diff.filter(~is_deleted).select(ACCOUNTS.key, *VERSION_KEY, "new.*")
    return upsert_with_surrogate_keys(
        transaction,
        LIVE_DIMENSION,
        upserts,
        ACCOUNTS.key,
        removed=diff.filter(is_deleted),
    )


STAGE_ACCOUNTS = StreamJob(
    "stg_account_merge",
    [ACCOUNT_FEED],
    _merge_staging,
    memory=[quarantine_table_for(ACCOUNT_FEED)],
)
ACCOUNT_HISTORY = StreamJob(
    "dim_history",
    [ACCOUNT_FEED],
    _update_history,
    account_changes,
    memory=[SEEN_CHANGES],
)


def stream_stg_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after merging a stream with late, duplicate and out-of-order changes."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [STG_ACCOUNT])
    initialize_live_staging(warehouse)
    STAGE_ACCOUNTS.run(warehouse, data_dir)
    return LIVE_STAGING.read(warehouse.snapshot())


def stream_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hybrid SCD Type 1 and Type 2 dimension from a stream, merging late changes into the history."""
    return with_end_as_text(
        LIVE_DIMENSION.read(ACCOUNT_HISTORY.trial(spark, data_dir)).drop(ACCOUNTS.key)
    )
