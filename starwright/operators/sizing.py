"""Input size estimates and session parallelism settings. Estimates affect query plans, never results."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inputs up to this size are fast to process even in a single task.
SMALL_INPUT_SETTING = "spark.starwright.smallInputBytes"
DEFAULT_SMALL_INPUT = "1m"

MIN_REPARTITION_BYTES = 256 * 2**10
SIZE_RATIO_THRESHOLD = 8

# Spark compares compressed file sizes to the broadcast threshold; uncompressed data is about this many times larger.
COMPRESSION_RATIO = 5
# A broadcast hash table needs several times its data size in memory, and a query may build several at once.
HEAP_PER_BROADCAST_BYTE = 40


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough that partitioning does not matter."""
    return _input_bytes(df) <= _byte_setting(
        df.sparkSession, SMALL_INPUT_SETTING, DEFAULT_SMALL_INPUT
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input size is within the session's broadcast threshold."""
    return _input_bytes(df) <= _broadcast_threshold_bytes(df.sparkSession)


def broadcast_if_narrow(df: DataFrame, sizing_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a projection of a wide table if it, or its source data `sizing_df`, is small enough.

    Spark estimates size from the table's files, which for a dimension mostly contain hashes. The size limit is
    derived from the session's broadcast threshold and memory; above it, `df` is returned without a hint.
    """
    spark, sizing_df = df.sparkSession, df if sizing_df is None else sizing_df
    driver_memory = spark.conf.get("spark.driver.memory", "1g")
    heap_bytes = min(
        _byte_setting(spark, f"spark.{role}.memory", driver_memory)
        for role in ("driver", "executor")
    )
    max_bytes = min(
        COMPRESSION_RATIO * _broadcast_threshold_bytes(spark),
        heap_bytes // HEAP_PER_BROADCAST_BYTE,
    )
    if max_bytes <= 0 or fits_broadcast(df):
        return df
    column_sizes = (
        _estimate_value_bytes(name, dtype) for name, dtype in sizing_df.dtypes
    )
    (total_bytes,) = sizing_df.agg(F.sum(sum(column_sizes))).first()
    return F.broadcast(df) if (total_bytes or 0) <= max_bytes else df


def is_much_larger(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether the input size of `df` is more than `SIZE_RATIO_THRESHOLD` times that of `other_df`."""
    return _input_bytes(df) > SIZE_RATIO_THRESHOLD * _input_bytes(other_df)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the input is too small for the scan to use every core."""
    return df.repartition(_default_parallelism(df)) if _may_leave_cores_idle(df) else df


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Like `ensure_parallelism`, for direct table scans. Skips the shuffle if there is at least one file per core."""
    needs_repartition = _may_leave_cores_idle(df) and len(
        df.inputFiles()
    ) < _default_parallelism(df)
    return df.repartition(_default_parallelism(df)) if needs_repartition else df


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _byte_setting(spark, "spark.sql.files.maxPartitionBytes", "128m")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    return _byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m")


def _estimate_value_bytes(name: str, dtype: str) -> Column:
    is_variable_width = dtype.startswith(
        ("string", "binary", "variant", "array", "map", "struct")
    )
    return (
        F.greatest(F.octet_length(F.col(name).cast("string")), F.lit(8))
        if is_variable_width
        else F.lit(8)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _may_leave_cores_idle(df: DataFrame) -> bool:
    return (
        MIN_REPARTITION_BYTES
        < _input_bytes(df)
        < _default_parallelism(df) * max_partition_bytes(df.sparkSession)
    )


def _input_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the plan's leaf relations. Spark treats a relation of unknown size as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _byte_setting(spark: SparkSession, name: str, default: str) -> int:
    number, unit = re.match(
        r"(-?\d+)(\w?)", spark.conf.get(name, default).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
