"""Slowly changing dimensions: new members, Type 1 overwrites and Type 2 versions in one pass.

Changes are detected by joining a narrow projection on the natural key hash. Only changed rows are materialized
and joined back by surrogate key, so a typical nightly load does not shuffle the wide dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import matching_labels, or_default
from starwright.functions.hashing import row_hash
from starwright.functions.times import OPEN_END, moment
from starwright.operators.actions import ACTION_COLUMN, INSERT, UPDATE, ActionCounts
from starwright.operators.keys import (
    UNKNOWN_KEY,
    allocate_keys,
    unknown_value,
    with_unknown_member,
)
from starwright.operators.sizing import fits_broadcast
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    CURRENT,
    END,
    LOADED,
    NK_HASH,
    START,
    TYPE1_HASH,
    TYPE2_HASH,
    UPDATED,
    DimensionSpec,
)
from starwright.storage.scratch import materialize_and_measure


def with_defaults(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Fill null attributes with the unknown member's values: 'unknown' for strings and -1 for numbers."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.coalesce(name, unknown_value(schema[name].dataType))
            for name in spec.attributes
        }
    )


def create_dimension(
    spark: SparkSession, spec: DimensionSpec, load_time: datetime
) -> DataFrame:
    """Create a dimension containing only the unknown member."""
    unknown_member = with_unknown_member(spec.table.empty(spark), spec.key)
    return open_versions(spec.with_hashes(unknown_member), moment(load_time))


def seed_unknown_member(
    dimension: DataFrame, spec: DimensionSpec, load_time: datetime
) -> tuple[DataFrame, int]:
    """Add the unknown member if it is missing, and return the dimension and its maximum surrogate key (at least 0)."""
    max_key, unknown_count = dimension.agg(
        F.max(spec.key), F.count_if(F.col(spec.key) == UNKNOWN_KEY)
    ).first()
    if not unknown_count:
        dimension = dimension.unionByName(
            create_dimension(dimension.sparkSession, spec, load_time)
        )
    return dimension, max(max_key or 0, 0)


def classify_changes(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    keep_history: bool = True,
) -> DataFrame:
    """Join each source row to every stored version of its natural key and add change flags.

    `source` must have one hashed row per natural key. The surrogate key and `is_current` come from the stored
    version and are null for a `new_member`. `overwrite` flags a Type 1 change, which also applies to expired
    versions. `expire` flags a Type 2 change, which applies only to a current version, so a key without one is
    never reopened.
    """
    hash_struct = F.struct(TYPE1_HASH, TYPE2_HASH).alias("_stored")
    stored_hashes = F.col("_stored")
    stored = spec.members(dimension).select(NK_HASH, spec.key, CURRENT, hash_struct)
    flags = {
        "new_member": stored_hashes.isNull(),
        "overwrite": or_default(stored_hashes[TYPE1_HASH] != F.col(TYPE1_HASH), False),
        "expire": or_default(
            F.col(CURRENT) & (stored_hashes[TYPE2_HASH] != F.col(TYPE2_HASH)), False
        )
        & F.lit(keep_history),
    }
    return (
        salted_join(stored, source, [NK_HASH], "right")
        .withColumns(flags)
        .drop("_stored")
    )


def plan_changes(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    keep_history: bool = True,
) -> DataFrame:
    """Return the rows from `classify_changes` that require an insert or update."""
    classified = classify_changes(
        dimension, source.select(*spec.attributes, *spec.hashed), spec, keep_history
    )
    return classified.filter("new_member OR overwrite OR expire")


def to_change_actions(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Explode planned changes into one row per INSERT or UPDATE action, each with its `reason`."""
    updates = {"type1_overwrite": F.col("overwrite"), "type2_expire": F.col("expire")}
    inserts = {"new_member": F.col("new_member"), "type2_version": F.col("expire")}
    reason = F.explode(matching_labels(updates | inserts)).alias("reason")
    action = F.when(F.col("reason").isin(*inserts), INSERT).otherwise(UPDATE)
    return changes.select(*spec.natural_key, spec.key, reason).withColumn(
        ACTION_COLUMN, action
    )


def merge_dimension(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    load_time: datetime,
    keep_history: bool = True,
) -> tuple[DataFrame, ActionCounts]:
    """Merge `source` into the dimension at `load_time`, and return the result and the action counts.

    An expired version's end time equals its successor's start time. Type 2 changes are ignored if `keep_history`
    is false. The merge is idempotent and never deletes rows. The unknown member is restored if missing and is
    excluded from change detection. If the merge is a no-op, the same `dimension` object is returned.
    """
    needs_insert = F.col("new_member") | F.col("expire")
    changes, counts = materialize_and_measure(
        plan_changes(dimension, source, spec, keep_history),
        inserted=F.count_if(needs_insert),
        updated=F.count_if("overwrite") + F.count_if("expire"),
    )
    dimension, max_key = seed_unknown_member(dimension, spec, load_time)
    if counts["updated"]:
        updates = changes.filter("NOT new_member").select(
            spec.key,
            F.when(F.col("overwrite"), type1_edit(spec, moment(load_time))).alias(
                "type1_edit"
            ),
            F.when(F.col("expire"), moment(load_time)).alias("expiry"),
        )
        table = (
            spec.table if fits_broadcast(updates) else spec.table.hashed_by(spec.hashes)
        )
        dimension = apply_version_updates(
            table.unpack(table.pack(dimension).join(updates, spec.key, "left")), spec
        )
    if counts["inserted"]:
        new_versions = allocate_keys(
            changes.filter(needs_insert), spec.key, max_key, row_hash(NK_HASH, spec.key)
        )
        dimension = dimension.unionByName(
            spec.table.conform(open_versions(new_versions, moment(load_time)))
        )
    return dimension, ActionCounts(**counts)


def open_versions(df: DataFrame, load_time: Column) -> DataFrame:
    """Mark hashed rows as current versions, effective from `load_time`."""
    return df.withColumns(
        {
            START: load_time,
            END: moment(OPEN_END),
            CURRENT: F.lit(True),
            UPDATED: load_time,
            LOADED: load_time,
        }
    )


def type1_edit(spec: DimensionSpec, load_time: Column) -> Column:
    """Build a struct of the values a Type 1 overwrite sets: the update time, the Type 1 attributes and their hash."""
    return F.struct(load_time.alias(UPDATED), *spec.type1, TYPE1_HASH)


def apply_version_updates(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Apply each version's `type1_edit` and expire it at its `expiry`. Either column may be null."""
    edit = F.col("type1_edit")
    expiry = F.col("expiry")
    assignments = {
        **{
            name: F.when(edit.isNull(), F.col(name)).otherwise(edit[name])
            for name in (*spec.type1, TYPE1_HASH)
        },
        END: F.coalesce(expiry, END),
        CURRENT: F.col(CURRENT) & expiry.isNull(),
        UPDATED: F.coalesce(F.greatest(edit[UPDATED], expiry), UPDATED),
    }
    return spec.table.conform(versions.withColumns(assignments))
