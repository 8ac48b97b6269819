"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starwright.storage.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "written_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard, which halves hex hashes where Snappy does not."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data written by `materialize` within the block when the block exits.

    Loads and micro-batches run in a scope so that long-running applications do not accumulate scratch data.
    """
    locations: list[Location] = []
    token = _scoped_scratch_locations.set(locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for location in locations:
            location.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, computing it once and truncating its lineage.

    Parquet is used instead of `checkpoint()` because it allows column pruning and gives the optimizer accurate size
    statistics. The files are deleted when the enclosing `scratch_scope` exits or, without one, at application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=compression or parquet_codec(spark))
    location = Location(spark, path)
    scoped_locations = _scoped_scratch_locations.get()
    if scoped_locations is None:
        location.remove_at_exit()
    else:
        scoped_locations.append(location)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
