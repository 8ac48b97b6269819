"""Restructure an existing dimension by backfilling a new attribute or compacting redundant versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import or_default, named_struct
from starwright.operators.keys import UNKNOWN_KEY, unknown_value
from starwright.operators.ordered import last_known, with_window_measures, previous
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    CURRENT,
    END,
    START,
    TYPE1_HASH,
    TYPE2_HASH,
    DimensionSpec,
)
from starwright.storage.scratch import materialize


def backfill_attribute(
    dimension: DataFrame, spec: DimensionSpec, attribute: str, values_df: DataFrame
) -> DataFrame:
    """Backfill a new `attribute` of `spec` on every version and recompute the hash that includes it.

    `values_df` must have at most one row per natural key. The unknown member and keys without a value get the
    default. Keys and validity periods are unchanged, so the next load only detects actual source changes.
    """
    key_cols = list(spec.natural_key)
    hash_col = TYPE1_HASH if attribute in spec.type1 else TYPE2_HASH
    lookup_df = values_df.select(
        *key_cols, F.col(attribute).cast(spec.attributes[attribute])
    )
    default = unknown_value(lookup_df.schema[attribute].dataType)
    value = F.coalesce(
        F.when(F.col(spec.key) != UNKNOWN_KEY, F.col(attribute)), default
    )
    backfilled_df = salted_join(
        dimension.drop(attribute), lookup_df, key_cols, "left"
    ).withColumn(attribute, value)
    return spec.table.conform(
        backfilled_df.withColumn(hash_col, spec.hashes()[hash_col])
    )


def find_redundant_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return versions that can be merged into the next, each with the `kept_key` and `first_start` of its chain.

    Consecutive versions form a chain if the earlier one is not current, ends exactly where the next starts and has
    the same Type 2 values. Gaps and overlaps break the chain. The last version in each chain is kept.
    """
    key_cols = list(spec.natural_key)
    order_cols = [START, END, spec.key]
    tracked_values = F.struct(*key_cols, *spec.type2)
    members_df = dimension.filter(F.col(spec.key) != UNKNOWN_KEY).select(
        spec.key, *key_cols, *spec.type2, START, END, CURRENT
    )
    lagged_df = with_window_measures(
        members_df,
        key_cols,
        order_cols,
        {
            "_before": previous(
                named_struct(values=tracked_values, end=END, current=CURRENT)
            )
        },
    )
    is_continuation = or_default(
        F.col("_before")
        == named_struct(values=tracked_values, end=START, current=F.lit(False)),
        False,
    )
    chained_df = with_window_measures(
        lagged_df,
        key_cols,
        order_cols,
        {"_chain": last_known(F.when(~is_continuation, F.col(spec.key)))},
        members_df,
    )
    chained_df = materialize(chained_df.select("_chain", *order_cols))
    chain_summary_df = chained_df.groupBy("_chain").agg(
        F.max(F.struct(*order_cols))[spec.key].alias("kept_key"),
        F.min(START).alias("first_start"),
    )
    mergeable_chains_df = chain_summary_df.filter("kept_key != _chain")
    redundant_df = salted_join(chained_df, mergeable_chains_df, ["_chain"]).filter(
        F.col(spec.key) != F.col("kept_key")
    )
    return redundant_df.select(spec.key, "kept_key", "first_start")
