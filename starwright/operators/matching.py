"""The join used by all merges to match target rows with source rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.sizing import fits_broadcast
from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize


def match(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the join key with the `target` row as `old` and the `source` row as `new`; either may be null.

    `source` must have one row per key. A full outer join shuffles both sides, so if only the source is small
    enough to broadcast, unmatched target rows bypass that join.
    """
    old_df, new_df = _pack_values(target, key_cols, "old"), _pack_values(
        source, key_cols, "new"
    )
    if fits_broadcast(target) or not fits_broadcast(source):
        return salted_join(old_df, new_df, key_cols, "full")
    new_df = materialize(new_df)
    matched_df, unmatched_df = (
        old_df.join(new_df, list(key_cols), how) for how in ("left_semi", "left_anti")
    )
    return salted_join(matched_df, new_df, key_cols, "full").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _pack_values(df: DataFrame, key_cols: Sequence[str], struct_name: str) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key_cols]
    return df.select(*key_cols, F.struct(*(value_cols or key_cols)).alias(struct_name))
