"""Repairs for violations detected by `constraints`. Each function returns only the affected rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import or_default
from starwright.functions.times import OPEN_END, moment
from starwright.operators.constraints import repeated_keys
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.ordered import (
    final,
    following,
    max_before,
    with_window_measures,
)
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    CURRENT,
    END,
    START,
    UPDATED,
    DimensionSpec,
    FactSpec,
)
from starwright.storage.scratch import materialize


def compute_version_repairs(
    dimension: DataFrame, spec: DimensionSpec, updated_at: datetime
) -> DataFrame:
    """Return the corrected versions needed to give each key a contiguous history.

    Each version ends where the next starts and takes the latest version's Type 1 values. The latest is current
    unless the key was closed (no version is current and the latest has ended). Hashes are recomputed so that the
    next load detects manual edits. Versions are never deleted, because facts may reference them.
    """
    measures = {
        "_next_start": following(START),
        "_was_current": max_before(CURRENT),
        "_last": final(F.struct(*spec.natural_key, *spec.type1)),
    }
    members_df = dimension.filter(F.col(spec.key) != UNKNOWN_KEY)
    versions_df = with_window_measures(
        members_df, list(spec.natural_key), [START, END, spec.key], measures
    )
    is_active = (
        F.col(CURRENT)
        | or_default("_was_current", False)
        | (F.col(END) == moment(OPEN_END))
    )
    corrections = {
        END: F.coalesce("_next_start", F.when(is_active, moment(OPEN_END)), END),
        CURRENT: F.col("_next_start").isNull() & is_active,
        **{name: F.col("_last")[name] for name in spec.type1},
    }
    row_struct = F.struct(*spec.table.columns)
    repaired_df = spec.with_hashes(
        versions_df.withColumn("_before", row_struct).withColumns(corrections)
    )
    return spec.table.conform(
        repaired_df.filter(row_struct != F.col("_before")).withColumn(
            UPDATED, moment(updated_at)
        )
    )


def find_duplicate_rows(fact_df: DataFrame, spec: FactSpec) -> DataFrame:
    """Return duplicate rows by natural key, each with the key of the first-loaded row as `kept_key`."""
    key_cols = list(spec.natural_key)
    duplicate_keys_df = repeated_keys(fact_df, key_cols, kept_key=F.min(spec.key)).drop(
        "row_count"
    )
    return salted_join(fact_df, materialize(duplicate_keys_df), key_cols).filter(
        F.col(spec.key) != F.col("kept_key")
    )
