"""Streaming jobs for the ledger feed: fact table loading, live totals and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null
from starwright.functions.times import hour_start, moment, now, seconds_between
from starwright.operators.actions import ActionCounts
from starwright.operators.lookup import VersionLookup
from starwright.operators.specs import LOADED, UPDATED
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    REQUIRED_LINE_COLUMNS,
    get_valid_line_changes,
)
from starwright.plans.marts.totals import TRACKED_COLUMNS, TOTALS, refresh_totals
from starwright.plans.setup import quarantine_incomplete, quarantine_table_for
from starwright.sources.schemas import CHANGE_ID, CHANGE_TIME, ENTRY_FEED, LANDED
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.warehouse import Transaction
from starwright.streaming.merging import (
    merge_aggregates,
    filter_newer_than_stored,
    upsert_with_surrogate_keys,
)
from starwright.streaming.runner import StreamJob

LATE_AFTER_SECONDS = 7200

LIVE_FACT = KeyedTable(
    FACT_ENTRY.at("core/fact_gl_entry_live", source_record_id="bigint").partitioned(
        FACT_ENTRY.partition
    ),
    LINE_KEY,
)
FEED_HOURS = KeyedTable(
    Table(
        "admin/gl_entry_feed_hours",
        hour_start="timestamp_ntz",
        changes="bigint",
        unusable="bigint",
        late="bigint",
        max_delay_seconds="bigint",
    ),
    ["hour_start"],
)


def _load_fact(transaction: Transaction, feed: DataFrame) -> ActionCounts:
    quarantine_incomplete(transaction, ENTRY_FEED, feed, REQUIRED_LINE_COLUMNS)
    changes = get_valid_line_changes(feed)
    upserts = filter_newer_than_stored(
        transaction, LIVE_FACT, changes, ENTRIES.key, LOADED
    )
    lines = VersionLookup(transaction.read(DIM_ACCOUNT), ACCOUNTS).as_of(
        upserts, "posted_datetime", probe=changes
    )
    load_time = moment(now())
    fact_rows = ENTRIES.with_hashes(lines).withColumns(
        {UPDATED: load_time, LOADED: F.coalesce(LOADED, load_time)}
    )
    return upsert_with_surrogate_keys(transaction, LIVE_FACT, fact_rows, ENTRIES.key)


def _deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream, emitting each change only in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a change to one task. An aggregation combines them before the
    shuffle, and a change is new if and only if its earliest and latest batch timestamps are equal.
    """
    grouped = feed.withColumn("batch_time", F.current_timestamp()).groupBy(
        CHANGE_ID,
        hour_start(CHANGE_TIME).alias("hour_start"),
        seconds_between(CHANGE_TIME, LANDED).alias("delay"),
        all_not_null(REQUIRED_LINE_COLUMNS).alias("usable"),
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        grouped.agg(is_new.alias("is_new")).filter("is_new").drop(CHANGE_ID, "is_new")
    )


def _count_changes(transaction: Transaction, changes: DataFrame) -> ActionCounts:
    flags = {
        "changes": F.lit(True),
        "unusable": ~F.col("usable"),
        "late": F.col("delay") > LATE_AFTER_SECONDS,
    }
    rows = changes.withColumns({**flags, "max_delay_seconds": F.col("delay")})
    sums = {name: F.sum(name) for name in flags}
    return merge_aggregates(
        transaction,
        FEED_HOURS,
        rows,
        **sums,
        max_delay_seconds=F.max("max_delay_seconds"),
    )


def _select_totals_columns(feed: DataFrame) -> DataFrame:
    return feed.select(*LINE_KEY, *TRACKED_COLUMNS, CHANGE_ID)


LOAD_FACT = StreamJob(
    "fact_load", [ENTRY_FEED], _load_fact, memory=[quarantine_table_for(ENTRY_FEED)]
)
LEDGER_TOTALS = StreamJob(
    "ledger_totals", [ENTRY_FEED], refresh_totals, _select_totals_columns
)
MONITOR_FEED = StreamJob(
    "landing_monitor", [ENTRY_FEED], _count_changes, _deduplicate_changes
)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the fact table with point-in-time account keys, preserving surrogate keys across corrections."""
    fact = LIVE_FACT.read(LOAD_FACT.trial(spark, data_dir, DIM_ACCOUNT))
    return fact.select(*LINE_KEY, ENTRIES.key, *ENTRIES.values, CHANGE_ID)


def stream_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live totals per account and month, where a correction retracts the line it replaces."""
    return LEDGER_TOTALS.trial(spark, data_dir).read(TOTALS)


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, invalid and late change counts and the maximum landing delay per event-time hour."""
    return FEED_HOURS.read(MONITOR_FEED.trial(spark, data_dir))
