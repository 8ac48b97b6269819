"""Fact table upserts with hash-based change detection: insert new rows and update only those that changed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import first_matching_label
from starwright.functions.hashing import pack_hash, unpack_hash
from starwright.functions.times import moment
from starwright.operators.actions import ACTION_COLUMN, INSERT, UPDATE
from starwright.operators.keys import fill_missing_keys, get_max_key
from starwright.operators.sieve import split_by_bloom_filter
from starwright.operators.sizing import is_much_larger, fits_broadcast
from starwright.operators.skew import salted_join
from starwright.operators.specs import LOADED, NK_HASH, UPDATE_HASH, UPDATED, FactSpec
from starwright.storage.buckets import BucketSpec

FORMER_PARTITION = "former_partition"


def prefilter_by_source_keys(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Return a superset of the `fact` rows whose keys appear in `source`.

    If `source` is small, most non-matching rows are filtered out before any shuffle.
    """
    if fits_broadcast(fact):
        return fact
    if fits_broadcast(source):
        return fact.join(source.select(NK_HASH), NK_HASH, "left_semi")
    return (
        split_by_bloom_filter(fact, source, [NK_HASH])[0]
        if is_much_larger(fact, source) and not _is_bucketed(fact)
        else fact
    )


def plan_fact_changes(
    fact: DataFrame, source: DataFrame, spec: FactSpec, load_time: datetime
) -> DataFrame:
    """Return the rows to INSERT or UPDATE, with the values they would have after a load at `load_time`.

    `source` must have one row per natural key. The surrogate key and `former_partition` come from the stored row and
    are null for inserts. If `source` already has `nk_hash`, it is used as the join key, so a side that is already
    partitioned by it is not shuffled again. Otherwise the hashes on both sides are recomputed rather than shuffled.
    """
    stored_cols = [UPDATE_HASH, LOADED, *spec.natural_key]
    join_fn = None
    if NK_HASH not in source.columns:
        source = spec.with_hashes(spec.typed(source))
        join_fn = partial(_join_with_packed_hashes, spec)
        stored_cols += spec.hashed[UPDATE_HASH]
    old_struct = F.struct(*dict.fromkeys(stored_cols)).alias("old")
    partition = spec.table.partition_label.alias(FORMER_PARTITION)
    stored = prefilter_by_source_keys(fact, source).select(
        NK_HASH, spec.key, old_struct, partition
    )
    old_row = F.col("old")
    assignments = {
        ACTION_COLUMN: first_matching_label(
            {
                INSERT: old_row.isNull(),
                UPDATE: old_row[UPDATE_HASH] != F.col(UPDATE_HASH),
            }
        ),
        **{name: F.coalesce(old_row[name], name) for name in spec.natural_key},
        UPDATED: moment(load_time),
        LOADED: F.coalesce(old_row[LOADED], moment(load_time)),
    }
    joined = salted_join(stored, source, [NK_HASH], "right", join=join_fn)
    return (
        joined.withColumns(assignments)
        .filter(F.col(ACTION_COLUMN).isNotNull())
        .drop("old")
    )


def merge_fact(
    fact: DataFrame, source: DataFrame, spec: FactSpec, load_time: datetime
) -> DataFrame:
    """Upsert `source` at `load_time` and return the full fact table. `action_type` is null for unchanged rows."""
    planned = plan_fact_changes(fact, source, spec, load_time).select(
        *spec.table.columns, ACTION_COLUMN
    )
    changes = fill_missing_keys(planned, spec.key, get_max_key(fact, spec.key))
    return changes.unionByName(
        fact.join(changes.select(spec.key), spec.key, "left_anti"),
        allowMissingColumns=True,
    )


def _is_bucketed(fact: DataFrame) -> bool:
    """Return whether the fact table is bucketed, in which case a Bloom filter would not save a shuffle."""
    return (
        BucketSpec.of(list({path.rpartition("/")[0] for path in fact.inputFiles()}))
        is not None
    )


def _join_with_packed_hashes(
    spec: FactSpec, stored: DataFrame, source: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join on the stored `nk_hash`, recomputing it and the other hashes where needed to avoid shuffling them."""
    old_row = F.col("old")
    old_hashes = spec.hashes("old.")
    new_hashes = spec.hashes()
    packed = {
        "_stored_hash": pack_hash(F.col(NK_HASH), old_hashes[NK_HASH]),
        "old": old_row.withField(
            UPDATE_HASH, pack_hash(old_row[UPDATE_HASH], old_hashes[UPDATE_HASH])
        ),
    }
    left = stored.withColumns(packed).drop(NK_HASH)
    right = source.drop(*new_hashes)
    hashes_match = (
        unpack_hash(F.col("_stored_hash"), old_hashes[NK_HASH]) == new_hashes[NK_HASH]
    )
    joined = left.join(
        right,
        [hashes_match, *(left[name] == right[name] for name in key if name != NK_HASH)],
        how,
    )
    unpacked = old_row.withField(
        UPDATE_HASH, unpack_hash(old_row[UPDATE_HASH], old_hashes[UPDATE_HASH])
    )
    return joined.withColumns({**new_hashes, "old": unpacked}).drop("_stored_hash")
