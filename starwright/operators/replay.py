"""Replay multiple dimension loads in a single pass.

Backfilling a month of batches one at a time would rewrite the dimension thirty times. After any load, every
version of a key has that load's Type 1 hash and every current version has its Type 2 hash, so later changes
can be detected from the batches alone. Only a key's first batch needs to be compared with the existing
dimension. The result and counts are the same as calling `merge_dimension` once per batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import or_default
from starwright.functions.hashing import row_hash
from starwright.operators.dimension import (
    apply_version_updates,
    classify_changes,
    open_versions,
    seed_unknown_member,
    type1_edit,
)
from starwright.operators.keys import allocate_keys
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    CURRENT,
    LOADED,
    NK_HASH,
    TYPE1_HASH,
    TYPE2_HASH,
    DimensionSpec,
)
from starwright.storage.scratch import materialize

# Selects the `classify_changes` rows that represent a key's current versions after its first load.
STAYS_OPEN = f"new_member OR {CURRENT}"


def replay_loads(
    dimension: DataFrame,
    batches_df: DataFrame,
    spec: DimensionSpec,
    first_load_time: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension after a series of loads, and the `inserted` and `updated` counts per `load_datetime`.

    `batches_df` must have at most one hashed row per natural key and `load_datetime`. All rows for a key are
    processed in one partition, so callers bound their number by limiting how many loads are replayed at once.
    """
    changes_df = materialize(
        _find_change_points(
            batches_df.select(*spec.attributes, *spec.hashed, LOADED), spec
        )
    )
    first_changes_df = materialize(
        classify_changes(dimension, changes_df.filter("is_first"), spec)
    )
    dimension, max_key = seed_unknown_member(dimension, spec, first_load_time)

    updates_df = first_changes_df.filter("NOT new_member").select(
        spec.key,
        F.coalesce(
            "type1_edit", F.when(F.col("overwrite"), type1_edit(spec, F.col(LOADED)))
        ).alias("type1_edit"),
        F.when(F.col("expire"), F.col(LOADED))
        .when(F.col(CURRENT), F.col("expiry"))
        .alias("expiry"),
    )
    existing_df = dimension.join(
        updates_df.dropna("all", subset=["type1_edit", "expiry"]), spec.key, "left"
    )

    current_keys_df = first_changes_df.filter(STAYS_OPEN).select(NK_HASH, spec.key)
    later_versions_df = salted_join(
        current_keys_df, changes_df.filter("changes_type2"), [NK_HASH]
    )
    inserts_df = later_versions_df.unionByName(
        first_changes_df.filter("new_member OR expire").select(
            *later_versions_df.columns
        )
    )
    inserts_df = open_versions(
        allocate_keys(
            inserts_df, spec.key, max_key, row_hash(NK_HASH, spec.key, LOADED)
        ),
        F.col(LOADED),
    )
    return apply_version_updates(existing_df, spec).union(
        apply_version_updates(inserts_df, spec)
    ), _counts_per_load(changes_df, first_changes_df)


def _find_change_points(batches_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each key's first load and later changes, with the last subsequent `type1_edit` and next `expiry`."""
    load_window = Window.partitionBy(NK_HASH).orderBy(LOADED)
    following_window = load_window.rowsBetween(1, Window.unboundedFollowing)
    flags = {
        "is_first": F.row_number().over(load_window) == 1,
        "changes_type1": F.lag(TYPE1_HASH).over(load_window) != F.col(TYPE1_HASH),
        "changes_type2": F.lag(TYPE2_HASH).over(load_window) != F.col(TYPE2_HASH),
    }
    lookahead_cols = {
        "type1_edit": F.max(
            F.when(F.col("changes_type1"), type1_edit(spec, F.col(LOADED)))
        ).over(following_window),
        "expiry": F.min(F.when(F.col("changes_type2"), F.col(LOADED))).over(
            following_window
        ),
    }
    return (
        batches_df.withColumns(flags)
        .filter(" OR ".join(flags))
        .withColumns(lookahead_cols)
    )


def _counts_per_load(changes_df: DataFrame, first_changes_df: DataFrame) -> DataFrame:
    """Count inserted and updated rows per load.

    After a key's first load, a Type 2 change expires and replaces all its current versions, and a Type 1 change
    updates all its existing versions.
    """
    key_counts_df = first_changes_df.groupBy(NK_HASH).agg(
        F.count_if(~F.col("new_member")).alias("stored"),
        F.count_if(F.expr(STAYS_OPEN)).alias("current"),
        *(
            F.count_if(flag).alias(flag)
            for flag in ("new_member", "overwrite", "expire")
        ),
    )
    is_first = F.col("is_first")
    expired_count = (
        F.when(is_first, F.col("expire"))
        .when(F.col("changes_type2"), F.col("current"))
        .otherwise(0)
    )
    inserted_count = expired_count + F.when(is_first, F.col("new_member")).otherwise(0)
    preceding_window = (
        Window.partitionBy(NK_HASH)
        .orderBy(LOADED)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_count = F.col("stored") + F.sum(inserted_count).over(preceding_window)
    overwritten_count = F.when(is_first, F.col("overwrite")).when(
        F.col("changes_type1"), version_count
    )
    counts = {
        "inserted": inserted_count,
        "updated": expired_count + or_default(overwritten_count, 0),
    }
    change_counts_df = changes_df.join(key_counts_df, NK_HASH).withColumns(counts)
    return change_counts_df.groupBy(LOADED).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
