"""Hilbert curve sharding for data skipping: a filter on any of several columns can prune most files.

Each dimension is quantised into buckets with roughly equal row counts. Consecutive cells on the curve are adjacent
in that grid, so a contiguous range of rows in curve order spans a narrow range of every dimension.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column
from starwright.llm.columns import pack, unpack
from starwright.operators.ordered import with_window_measures, sum_before
from starwright.operators.sizing import shuffle_partitions
from starwright.storage.scratch import materialize, materialize_and_measure

# The Hilbert state table has n * 4**n entries, and no ordering prunes well with more dimensions anyway.
MAX_DIMENSIONS = 6
STATE_BITS = 9


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    num_shards: int,
    tiebreakers: Sequence[ColumnOrName] = (),
    weight: ColumnOrName | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add each row's `curve_index`, 0-based `shard` and `slot`, its consecutive 0-based position within the shard.

    `dimensions` may be of any orderable type and get `2**bits` buckets each. Rows are sorted by curve index, then by
    `tiebreakers`, and split into shards whose row counts differ by at most one. With a `weight`, such as row size in
    bytes, each shard's total weight instead differs from the mean by at most the largest row weight. A skewed cell
    can be split across shards. The dimensions are read several times, so materialize them first if they are expensive.

    Nulls sort first in each dimension, and weights that are null or below 1 are treated as 1. Rows that tie on all
    sort keys, including duplicates, get consecutive positions in arbitrary order. Some shards stay empty if there are
    too few rows, and empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = pack(
        df,
        curve_index=hilbert_index(
            [quantise(df, dimension, bits) for dimension in dimensions], bits
        ),
        # Use the input partition ID as the last tiebreaker, so that even duplicate rows are spread across tasks.
        ties=F.struct(
            *(
                as_column(col).alias(f"tie{i}")
                for i, col in enumerate([*tiebreakers, F.spark_partition_id()])
            )
        ),
        weight=(
            F.lit(1)
            if weight is None
            else F.greatest(as_column(weight).cast("bigint"), F.lit(1))
        ),
    )
    sorted_df, total_weight = _sort_by_curve_index(packed_df)
    if weight is None:
        shard = _multiply_floor_divide(F.col("place"), num_shards, total_weight)
        shard_offset = total_weight - _multiply_floor_divide(
            num_shards - F.col("shard"), total_weight, num_shards
        )
        sharded_df = sorted_df.withColumn("shard", shard).withColumn(
            "first_place", shard_offset
        )
    else:
        cum_weight = F.col("weight_before") + F.sum("weight").over(
            Window.partitionBy("stretch").orderBy("place")
        )
        sharded_df = sorted_df.withColumn(
            "shard",
            _multiply_floor_divide(
                2 * cum_weight - F.col("weight"), num_shards, 2 * total_weight
            ),
        )
        # Broadcast the offsets, which have only one row per shard.
        sharded_df = sharded_df.join(
            F.broadcast(
                sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
            ),
            "shard",
        )
    slot = F.col("place") - F.col("first_place")
    return unpack(
        sharded_df,
        curve_index="curve_index",
        shard=F.col("shard").cast("int"),
        slot=slot,
    )


def write_shards(
    sharded_df: DataFrame, folder: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the result of `assign_shards` to `folder/shard=N` without another shuffle.

    Return per-shard statistics for file pruning: the row count (`rows`) and each dimension's min (`least`) and max (`greatest`).
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("least"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("greatest"),
    )


def quantise(df: DataFrame, dimension: ColumnOrName, bits: int) -> Column:
    """Return each value's quantile bucket from 0 to `2**bits - 1`, based on exact counts. Nulls map to bucket 0."""
    value = as_column(dimension)
    counts_df = (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    counts_df, metrics = materialize_and_measure(
        counts_df.withColumn("line", F.lit(0)), count=F.sum("count")
    )
    ranked_df = with_window_measures(
        counts_df, ["line"], ["value"], {"before": sum_before("count")}
    )
    bucket = _multiply_floor_divide(
        2 * F.col("before") + F.col("count"), 2**bits, 2 * (metrics["count"] or 1)
    )
    # Collects at most one row per bucket.
    boundaries = sorted(
        ranked_df.groupBy(bucket.alias("level")).agg(F.min("value")).collect()
    )
    lower_bounds = F.array(*(F.lit(bound) for _, bound in boundaries)).cast(
        f"array<{dict(counts_df.dtypes)['value']}>"
    )
    return F.lit([0, *(bucket for bucket, _ in boundaries)])[
        F.size(F.filter(lower_bounds, lambda bound: bound <= value))
    ]


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell in a grid with `2**bits` cells along each axis."""
    num_dims = len(coordinates)
    if (
        not 1 <= num_dims <= MAX_DIMENSIONS
        or not 1 <= num_dims * bits <= 63 - STATE_BITS
    ):
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and {63 - STATE_BITS} bits in all"
        )
    transitions = _bigint_array_literal(_build_hilbert_state_table(num_dims))

    def apply_transition(cell: Column, acc: Column, bit: Column) -> Column:
        # The accumulator holds the index digits so far in its high bits and the curve state in its low bits.
        axis_bits = (
            F.shiftleft(F.getbit(cell[axis], bit).cast("int"), axis)
            for axis in range(num_dims)
        )
        transition = transitions[
            (acc % 2**STATE_BITS).cast("int") * 2**num_dims
            + reduce(operator.add, axis_bits)
        ]
        return (
            F.shiftleft(F.shiftright(acc, STATE_BITS), STATE_BITS + num_dims)
            + transition
        )

    def encode_cell(cell: Column) -> Column:
        bit_positions = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(
            bit_positions,
            F.lit(0).cast("bigint"),
            lambda acc, bit: apply_transition(cell, acc, bit),
        )

    # Pass the coordinates as a lambda argument so that they are evaluated once instead of once per bit.
    return F.shiftright(
        F.transform(F.array(F.array(*coordinates)), encode_cell)[0], STATE_BITS
    )


def _build_hilbert_state_table(num_dims: int) -> list[int]:
    """Build the transition table that maps each curve state and hypercube corner to an index digit and the next state.

    A state encodes the curve's entry corner and axis rotation (Hamilton, "Compact Hilbert Indices", 2006). In the
    initial state, corners are visited in Gray code order.
    """
    num_corners = 2**num_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> num_dims - shift) % num_corners

    transitions = [0] * (num_dims * num_corners * num_corners)
    for state in range(num_dims * num_corners):
        rotation, entry = divmod(state, num_corners)
        for digit in range(num_corners):
            odd_digit = max(digit - 1, 0) | 1
            next_entry = entry ^ rotate_left(to_gray_code(odd_digit - 1), rotation)
            exit_axis = (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
            next_state = (
                rotation + exit_axis + 1
            ) % num_dims * num_corners + next_entry
            transitions[
                state * num_corners
                + (entry ^ rotate_left(to_gray_code(digit), rotation))
            ] = (digit << STATE_BITS | next_state)
    return transitions


def _sort_by_curve_index(packed_df: DataFrame) -> tuple[DataFrame, int]:
    """Sort rows by curve index and return them with their total weight.

    Add the global row position (`place`), partition ID (`stretch`) and weight of all earlier partitions (`weight_before`).
    """
    num_partitions = shuffle_partitions(packed_df)
    sorted_df = packed_df.repartitionByRange(
        num_partitions, "curve_index", "ties"
    ).sortWithinPartitions("curve_index", "ties")
    partition_id = F.spark_partition_id()
    local_position = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("bigint"), 33
    )
    # Range bounds are sampled, so materialize the result to give all downstream reads the same partitioning.
    materialized_df = materialize(
        sorted_df.withColumns({"stretch": partition_id, "place": local_position}).drop(
            "ties"
        )
    )
    totals = {
        row["stretch"]: row
        for row in materialized_df.groupBy("stretch")
        .agg(F.count("*"), F.sum("weight"))
        .collect()
    }
    row_offsets, weight_offsets = (
        list(
            accumulate(
                (totals[i][field] if i in totals else 0 for i in range(num_partitions)),
                initial=0,
            )
        )
        for field in (1, 2)
    )
    offset_columns = {
        "place": _bigint_array_literal(row_offsets)[F.col("stretch")] + F.col("place"),
        "weight_before": _bigint_array_literal(weight_offsets)[F.col("stretch")],
    }
    return materialized_df.withColumns(offset_columns), max(weight_offsets[-1], 1)


def _multiply_floor_divide(value: Column, numerator: int, denominator: int) -> Column:
    """Return `value * numerator / denominator` rounded down, using exact decimal arithmetic."""
    return F.call_function(
        "div", value.cast("decimal(38,0)") * numerator, F.lit(denominator)
    )


def _bigint_array_literal(values: Sequence[int]) -> Column:
    # Build the array from a single literal to avoid one JVM call per element.
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
