"""Deduplicate rows by key.

Spark applies the `row_number` limit within each task before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.skew import salted_join


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`. Ties are treated as duplicates."""
    return _first(df, key_cols, [F.desc(name) for name in order_by])


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key according to `order_by`. Ties are treated as duplicates."""
    return _first(df, key_cols, [F.asc(name) for name in order_by])


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID, assuming rows with the same ID are identical. Cheaper than `distinct` on wide rows."""
    return get_earliest_records(df, [id_col], [id_col])


def with_canonical_id(
    df: DataFrame,
    content_col: str,
    order_by: Sequence[str],
    is_eligible: Column,
    existing: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, holding the ID of the earliest eligible row with the same `content_col`.

    The ID is the last column of `order_by`, and ineligible rows get null. Canonical rows from a previous run,
    passed as `existing`, take precedence regardless of sort order.
    """
    candidates = df.filter(is_eligible).select(
        content_col, F.lit(True).alias("_is_new"), *order_by
    )
    canonical = get_earliest_records(
        candidates.union(existing.select(content_col, F.lit(False), *order_by)),
        [content_col],
        ["_is_new", *order_by],
    )
    joined = salted_join(
        df,
        canonical.select(content_col, F.col(order_by[-1]).alias(output_col)),
        [content_col],
        "left",
    )
    return joined.withColumn(output_col, F.when(is_eligible, F.col(output_col)))


def _first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
