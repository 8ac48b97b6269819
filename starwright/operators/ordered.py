"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task. Here, hot keys are range-partitioned into slices that are
windowed independently, and one summary row per slice propagates state between them.
If there are no hot keys, a standard window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.functions.columns import (
    ColumnOrName,
    as_column,
    or_default,
    named_struct,
)
from starwright.operators.skew import HotKeys, find_hot_keys
from starwright.storage.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then combined."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own slice."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a slice into the state other slices need, given each row's sort key and `within` value."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the contribution from other slices, as a window over the summaries."""
    combine: Callable[[Column, Column], Column]
    """Combines `within` and `carry` into the final value. `carry` is null if no other slice contributes."""


def with_window_measures(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by `key_cols` and sorted ascending by `order_cols`.

    If `df` is expensive to compute, pass its upstream table as `probe` to detect hot keys there instead.
    """
    hot_keys = find_hot_keys(df if probe is None else probe, key_cols)
    if not hot_keys:
        return _apply_window(df, key_cols, order_cols, measures)
    non_skewed_df = _apply_window(
        df.filter(~hot_keys.is_hot), key_cols, order_cols, measures
    )
    return non_skewed_df.unionByName(
        _apply_sliced_window(df.filter(hot_keys.is_hot), hot_keys, order_cols, measures)
    )


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key, within: F.count("*"),
        carry=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=_add_carry,
    )


def sum_before(column: ColumnOrName) -> WindowMeasure:
    """Compute the sum over all preceding rows, or 0 for the first row."""
    return WindowMeasure(
        within=lambda window: or_default(F.sum(column).over(_before(window)), 0),
        summary=lambda sort_key, within: F.sum(column),
        carry=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=_add_carry,
    )


def max_before(column: ColumnOrName) -> WindowMeasure:
    """Compute the maximum over all preceding rows, or null for the first row."""
    return WindowMeasure(
        within=lambda window: F.max(column).over(_before(window)),
        summary=lambda sort_key, within: F.max(column),
        carry=lambda summary, window: F.max(summary).over(_before(window)),
        combine=F.greatest,
    )


def previous(column: ColumnOrName) -> WindowMeasure:
    """Get the previous row's value (lag). Wrap nullable columns in a struct."""
    return WindowMeasure(
        within=lambda window: F.lag(column).over(window),
        summary=lambda sort_key, within: F.max_by(column, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def following(column: ColumnOrName) -> WindowMeasure:
    """Get the next row's value (lead). Wrap nullable columns in a struct."""
    return WindowMeasure(
        within=lambda window: F.lead(column).over(window),
        summary=lambda sort_key, within: F.min_by(column, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def last_known(column: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key, within: F.max_by(
            column, F.when(as_column(column).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before(window)
        ),
        combine=F.coalesce,
    )


def final(column: ColumnOrName) -> WindowMeasure:
    """Get the value from the group's last row. Wrap nullable columns in a struct."""
    return WindowMeasure(
        within=lambda window: F.last(column).over(_unbounded_frame(window)),
        summary=lambda sort_key, within: F.max_by(column, sort_key),
        carry=lambda summary, window: F.last(summary).over(_unbounded_frame(window)),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def trailing(column: ColumnOrName, num_rows: int) -> WindowMeasure:
    """Collect the non-null values of up to `num_rows` immediately preceding rows into an array, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(
            values, F.greatest(F.size(values) - num_rows + 1, F.lit(1)), num_rows
        )

    return WindowMeasure(
        within=lambda window: F.collect_list(column).over(
            window.rowsBetween(-num_rows, -1)
        ),
        summary=lambda sort_key, within: F.max_by(
            take_last(F.concat(within, F.array(column))), sort_key
        ),
        carry=lambda summary, window: F.flatten(
            F.collect_list(summary).over(window.rowsBetween(-num_rows, -1))
        ),
        combine=lambda within, carry: F.when(carry.isNull(), within).otherwise(
            take_last(F.concat(carry, within))
        ),
    )


def _apply_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_sliced_window(
    df: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    partitioned_df = df.repartitionByRange(
        sum(hot_keys.pieces.values()), *hot_keys.key, *order_cols
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent on both sides of the join.
    sliced_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    ).withColumn("_group", F.struct(*hot_keys.key))
    partial_df = _apply_window(sliced_df, ["_slice", "_group"], order_cols, measures)
    summaries_df = partial_df.groupBy("_slice", "_group").agg(
        *(
            measure.summary(F.struct(*order_cols), F.col(name)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carry_struct = named_struct(
        **{
            name: measure.carry(F.col(name), summary_window)
            for name, measure in measures.items()
        }
    )
    # Safe to broadcast at any table size: one row per (slice, hot key), at most eight per shuffle partition.
    carry_df = F.broadcast(
        summaries_df.select("_slice", "_group", carry_struct.alias("_carry"))
    )
    combined_cols = {
        name: measure.combine(F.col(name), F.col("_carry")[name])
        for name, measure in measures.items()
    }
    return (
        partial_df.join(carry_df, ["_slice", "_group"])
        .withColumns(combined_cols)
        .select(*df.columns, *measures)
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(within: Column, carry: Column) -> Column:
    return within + or_default(carry, 0)
