"""Helpers for inspecting DataFrames and their physical plans in tests."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support.session import settings

# Physical operators that scale poorly or serialize rows to Python workers.
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_counts = Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        )
    return max(row_counts.values()) / row_counts.total()


@contextmanager
def recorded_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written within the block."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_and_write(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    with patch.object(df_class, "write", property(record_and_write)):
        yield plans
