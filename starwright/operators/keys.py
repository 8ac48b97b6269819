"""Surrogate keys and the unknown member."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starwright.functions.columns import ColumnOrName, as_column
from starwright.functions.hashing import hex_prefix_to_long
from starwright.operators.sizing import shuffle_partitions
from starwright.storage.scratch import materialize

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "unknown"

# What the unknown member holds in a column of each type. Other types hold null.
UNKNOWN_VALUES = (
    (StringType, UNKNOWN_TEXT),
    (NumericType, UNKNOWN_KEY),
    (BooleanType, False),
    ((DateType, TimestampType, TimestampNTZType), date(1900, 1, 1)),
)

BUCKETS_PER_PARTITION = 32
BUCKET_DIGITS = 7

# `monotonically_increasing_id` counts a task's rows in its low bits and has the task's number above them.
PARTITION_ID_SHIFT = 33


def get_max_key(table: DataFrame, key: str) -> int:
    """The greatest key in use, or 0 if there is no positive one."""
    return max(table.agg(F.max(key)).first()[0] or 0, 0)


def allocate_keys(
    rows: DataFrame, key: str, after: int, digest: ColumnOrName
) -> DataFrame:
    """Number rows from `after + 1` without gaps, in the order of `digest`, a hex hash unique to each row.

    The same rows get the same keys however they are ordered or partitioned. Ranges of the hash form evenly
    filled buckets, which are numbered in parallel, each continuing where those before it end. The rows
    are read twice, so pass a stored table. Only the bucket sizes, 32 per partition, are fetched.
    """
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(rows)
    bucket = F.shiftright(
        hex_prefix_to_long(digest, BUCKET_DIGITS) * buckets, 4 * BUCKET_DIGITS
    ).cast("int")
    rows = rows.withColumn("_bucket", bucket)
    sizes = dict(rows.groupBy("_bucket").count().collect())
    start = _key_offsets(sizes, after)[F.col("_bucket")]
    place = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(as_column(digest))
    )
    return rows.withColumn(key, start + place).drop("_bucket")


def fill_missing_keys(rows: DataFrame, key: str, after: int) -> DataFrame:
    """Store the rows, and give each whose `key` is null one of the next keys above `after`, without a shuffle.

    Each task counts its own rows, and continues where those before it end. Which row gets which number depends on
    the partitioning, but is settled once they are stored. This suits facts, whose keys nothing refers to;
    dimensions use `allocate_keys`.
    """
    task = F.shiftright("_place", PARTITION_ID_SHIFT).cast("int")
    place = F.col("_place") % 2**PARTITION_ID_SHIFT + 1
    stored = materialize(
        rows.withColumn(
            "_place", F.when(F.col(key).isNull(), F.monotonically_increasing_id())
        )
    )
    sizes = dict(
        stored.filter("_place IS NOT NULL").groupBy(task).agg(F.max(place)).collect()
    )
    return stored.withColumn(
        key, F.coalesce(key, _key_offsets(sizes, after)[task] + place)
    ).drop("_place")


def _key_offsets(sizes: Mapping[int, int], after: int) -> Column:
    """An array of the last key before each numbered group of these sizes."""
    starts = accumulate(
        (sizes.get(number, 0) for number in range(max(sizes, default=0))), initial=after
    )
    return F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")


def unknown_value(data_type: DataType) -> Column:
    """The stand-in for a missing value of this type."""
    value = next(
        (value for kinds, value in UNKNOWN_VALUES if isinstance(data_type, kinds)), None
    )
    return F.lit(value).try_cast(data_type)


def with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """Any table with exactly one row of key -1, its values derived from the schema alone."""
    values = (
        unknown_value(column.dataType).alias(column.name) for column in dimension.schema
    )
    member = dimension.sparkSession.range(1, numPartitions=1).select(*values)
    return dimension.filter(~F.col(key).eqNullSafe(UNKNOWN_KEY)).unionByName(member)
