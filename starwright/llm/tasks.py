"""Helpers for running Python on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starwright.storage.filesystem import Location
from starwright.storage.scratch import new_scratch_path

# Number of bytes or list elements a task processes at a time. A single longer value is never split.
SLICE_LENGTH = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and ship this package to all executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_LENGTH)
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive has already been shipped with `--py-files`.
    if context in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    file = Location(spark, path)
    file.write_new(buffer.getvalue())
    file.remove_at_exit()
    context.addPyFile(path)
    _prepared_contexts.add(context)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    max_rows: int = SLICE_LENGTH,
) -> Column:
    """Apply `func` slice by slice to a column of non-null texts or arrays. Only that column leaves the JVM."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(batch, max_rows)]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    prepare_workers(spark)
    return F.arrow_udf(apply_in_slices, return_type)(values)


def iter_slices(values: pa.Array, max_rows: int = SLICE_LENGTH) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text or list array, each about `SLICE_LENGTH` in size and at most `max_rows` rows."""
    lengths = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    split_points = (
        np.flatnonzero(
            np.diff(starts // SLICE_LENGTH + np.arange(len(values)) // max_rows)
        )
        + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(values)]):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
