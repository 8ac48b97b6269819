"""Merge conformed rows into staging, dimension and fact tables, creating the tables if they do not exist."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starwright.functions.times import moment
from starwright.operators.actions import (
    ACTION_COLUMN,
    INSERT,
    UPDATE,
    ActionCounts,
    count_actions,
)
from starwright.operators.dedup import get_latest_records
from starwright.operators.dimension import merge_dimension, create_dimension
from starwright.operators.fact import FORMER_PARTITION, plan_fact_changes
from starwright.operators.keys import fill_missing_keys, get_max_key
from starwright.operators.sieve import split_by_bloom_filter
from starwright.operators.sizing import is_much_larger, is_small
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    NK_HASH,
    UPDATE_HASH,
    UPDATED,
    DimensionSpec,
    FactSpec,
)
from starwright.operators.staging import upsert
from starwright.sources.schemas import CHANGE_ID
from starwright.sources.table import Table
from starwright.storage.buckets import BucketSpec
from starwright.storage.scratch import materialize, materialize_and_measure
from starwright.storage.warehouse import Snapshot, Transaction, Warehouse


def filter_newer_than_applied(
    snapshot: Snapshot, applied_log: Table, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes whose change ID is greater than any recorded for their key in `applied_log`.

    Only log entries at or above the minimum incoming change ID matter, so the scan skips files from older batches.
    """
    if not snapshot.folders(applied_log):
        return changes
    (min_change_id,) = changes.agg(F.min(CHANGE_ID)).first()
    recent_df = snapshot.read(applied_log).filter(F.col(CHANGE_ID) >= min_change_id)
    if is_much_larger(recent_df, changes) and not is_small(recent_df):
        recent_df, _ = split_by_bloom_filter(recent_df, changes, key)
    max_applied_df = materialize(
        recent_df.groupBy(*key).agg(F.max(CHANGE_ID).alias("_applied"))
    )
    joined_df = salted_join(changes, max_applied_df, key, "left")
    return joined_df.filter(
        F.col("_applied").isNull() | (F.col(CHANGE_ID) > F.col("_applied"))
    ).select(*changes.columns)


def accept_changes(
    transaction: Transaction, accepted: Table, changes: DataFrame, key: Sequence[str]
) -> int:
    """Append the latest change per key to the `accepted` log and return the number of rows appended.

    A change is skipped if the log already has an equal or greater change ID for its key.
    """
    newer_df = filter_newer_than_applied(
        transaction, accepted, accepted.conform(changes), key
    )
    return transaction.append(accepted, get_latest_records(newer_df, key, [CHANGE_ID]))


def load_staging(
    transaction: Transaction,
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    version: str | None = None,
) -> ActionCounts:
    """Upsert one row per primary key."""
    return count_actions(
        upsert(transaction.read(table), source_df, key, version),
        partial(transaction.replace, table),
    )


def load_dimension(
    transaction: Transaction,
    spec: DimensionSpec,
    source_df: DataFrame,
    load_time: datetime,
    keep_history: bool = True,
) -> ActionCounts:
    """Merge one hashed row per natural key into a dimension, skipping the rewrite if nothing changed."""
    target_df = (
        transaction.read(spec.table)
        if transaction.has(spec.table)
        else create_dimension(transaction.spark, spec, load_time)
    )
    merged_df, counts = merge_dimension(
        target_df, source_df, spec, load_time, keep_history
    )
    if merged_df is not target_df or not transaction.has(spec.table):
        transaction.replace(spec.table, merged_df)
    return counts


def load_fact(
    transaction: Transaction,
    spec: FactSpec,
    source_df: DataFrame,
    load_time: datetime,
    add_dimension_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ActionCounts:
    """Merge one row per natural key, hashed or not, into a fact table, rewriting only the affected partitions.

    `add_dimension_keys` receives only the changed rows, in packed form (see `Table.pack`), and must not modify the
    hashed values. Materialize `source_df` first so its size is known: a small source avoids shuffling the fact table.
    """
    fact_df = transaction.read(spec.table)
    observation = Observation()
    action = F.col(ACTION_COLUMN)
    if NK_HASH not in source_df.columns and BucketSpec.of(
        transaction.folders(spec.table)
    ):
        source_df = spec.with_hashes(spec.typed(source_df))
    diff_df = spec.typed(plan_fact_changes(fact_df, source_df, spec, load_time))
    packed_df = spec.table.pack(
        diff_df if UPDATE_HASH in source_df.columns else diff_df.drop(UPDATE_HASH)
    )
    planned_df = add_dimension_keys(packed_df).observe(
        observation,
        F.count_if(action == INSERT).alias(INSERT),
        F.count_if(action == UPDATE).alias(UPDATE),
        F.collect_set(FORMER_PARTITION).alias("left"),
        F.collect_set(spec.table.partition_label).alias("entered"),
    )
    max_key = get_max_key(fact_df, spec.key) if transaction.folders(spec.table) else 0
    changes_df = fill_missing_keys(
        planned_df.select(*spec.table.columns, ACTION_COLUMN), spec.key, max_key
    )
    counts = ActionCounts(observation.get[INSERT], observation.get[UPDATE])
    transaction.create(spec.table)
    if counts != ActionCounts():
        # When partitioning by surrogate key, a row's partition is unknown until its key is assigned.
        affected_partitions = (
            {*observation.get["left"], *observation.get["entered"]}
            if spec.months_of
            else None
        )
        transaction.amend_packed(
            spec.table,
            changes_df.filter(action == UPDATE).select(spec.key),
            changes_df,
            affected_partitions,
        )
    return counts


def overwrite_rows(
    transaction: Transaction, table: Table, key: str, df: DataFrame, load_time: datetime
) -> ActionCounts:
    """Overwrite dimension or fact rows by surrogate `key`, setting their update timestamp to `load_time`."""
    df, counts = materialize_and_measure(
        table.conform(df.withColumn(UPDATED, moment(load_time))), updated=F.count("*")
    )
    if counts["updated"]:
        transaction.amend(table, df.select(key), df)
    return ActionCounts(**counts)


def bucket_fact(warehouse: Warehouse, table: Table, num_buckets: int) -> None:
    """Bucket a fact table by natural key in a one-time shuffle, replacing its partitioning.

    Use this when loads restate much of the table: change detection needs no shuffle, but any change rewrites the
    whole table. Set `num_buckets` to at least the number of shuffle partitions used by the loads. Rows with the same
    key share a bucket, so deduplicate heavily repeated keys first to avoid skew.
    """
    bucket_spec = BucketSpec(NK_HASH, num_buckets)
    with warehouse.transaction() as transaction:
        transaction.replace_bucketed(
            table, bucket_spec.gather(transaction.read(table)), bucket_spec
        )
