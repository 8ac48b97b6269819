"""Helpers for merging a micro-batch into a stored table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import or_default, named_struct
from starwright.operators.actions import (
    ACTION_COLUMN,
    INSERT,
    UPDATE,
    ActionCounts,
    count_actions,
)
from starwright.operators.dedup import get_latest_records
from starwright.operators.keys import fill_missing_keys
from starwright.sources.schemas import CHANGE_ID
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Snapshot, Transaction


def filter_newer_than_stored(
    snapshot: Snapshot, table: KeyedTable, changes: DataFrame, *preserved_columns: str
) -> DataFrame:
    """Return each key's latest change unless it is stale, with its `action_type` and the stored `preserved_columns`."""
    latest = get_latest_records(changes, table.key, [CHANGE_ID])
    if snapshot.folders(table.base):
        latest = materialize(latest)
    matched = table.read(snapshot, latest.select(*table.key))
    existing = matched.select(
        *table.key, *preserved_columns, named_struct(id=CHANGE_ID).alias("_old")
    )
    return (
        latest.join(existing, table.key, "left")
        .filter(or_default(F.col(CHANGE_ID) > F.col("_old.id"), True))
        .withColumn(
            ACTION_COLUMN, F.when(F.col("_old").isNull(), INSERT).otherwise(UPDATE)
        )
        .drop("_old")
    )


def merge_aggregates(
    transaction: Transaction, table: KeyedTable, rows: DataFrame, **agg_exprs: Column
) -> ActionCounts:
    """Merge rows with the table's schema into it, aggregating each column over stored and new rows with `agg_exprs`."""
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    totals = (
        table.base.conform(rows)
        .groupBy(*table.key)
        .agg(*aggregates, F.lit(INSERT).alias(ACTION_COLUMN))
    )
    if transaction.has(table.base):
        totals = materialize(totals.drop(ACTION_COLUMN))
        existing = table.read(transaction, totals.select(*table.key))
        action = (
            F.when(F.count("*") == 1, INSERT).otherwise(UPDATE).alias(ACTION_COLUMN)
        )
        totals = (
            existing.unionByName(totals).groupBy(*table.key).agg(*aggregates, action)
        )
    return count_actions(totals, partial(table.upsert, transaction))


def upsert_with_surrogate_keys(
    transaction: Transaction,
    table: KeyedTable,
    rows: DataFrame,
    surrogate_key: str,
    removed: DataFrame | None = None,
) -> ActionCounts:
    """Upsert rows, assigning a previously unused key wherever `surrogate_key` is null."""
    bookmark = f"last key of {table.base.path}"
    last_key = transaction.bookmarks.get(bookmark, 0)
    upserted = table.upsert(
        transaction, fill_missing_keys(rows, surrogate_key, last_key), removed
    )
    is_new = F.col(surrogate_key) > last_key
    inserted, updated, max_key = upserted.agg(
        F.count_if(is_new), F.count_if(~is_new), F.max(surrogate_key)
    ).first()
    transaction.bookmarks[bookmark] = max_key if inserted else last_key
    return ActionCounts(inserted, updated)
