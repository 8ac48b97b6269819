"""Read a landing directory that has one subdirectory per sender, each nested to any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.text import replace_text
from starwright.storage.filesystem import Location, escape_glob
from starwright.storage.scratch import materialize

# Hadoop output committers stage uncommitted files under this directory.
TEMPORARY_PATH_SEGMENT = "/_temporary/"


class DropFolder:
    """A landing directory reader that also handles hidden paths.

    Spark ignores names starting with `_` or `.`. Hidden directories other than `_temporary` are read anyway;
    the remaining hidden paths are listed in `skipped`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        location = Location(spark, root)
        self.spark, self.root = spark, location.absolute()
        self.skipped: list[str] = []
        self._roots = [self.root]
        for path, is_dir in location.hidden():
            is_readable = (
                is_dir
                and TEMPORARY_PATH_SEGMENT not in f"{path.removeprefix(self.root)}/"
            )
            (self._roots if is_readable else self.skipped).append(path)

    def files(self) -> DataFrame:
        """Return each file's `path`, `length`, `modificationTime` and `content` (read only if selected)."""
        return read_paths(self.spark.read.format("binaryFile"), self._roots)

    def numbered_lines(self) -> DataFrame:
        """Return each line's `text`, 1-based `file_line` and `arrival_id`. Files may be split across tasks."""
        metadata = F.col("_metadata")
        lines_df = read_paths(
            self.spark.read.format("text").option("lineSep", "\n"), self._roots
        ).select(
            arrival_id(
                source_path(), metadata["file_size"], metadata["file_modification_time"]
            ).alias("arrival_id"),
            metadata["file_block_start"].alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("text"),
        )
        lines_df = materialize(lines_df)
        splits_df = lines_df.groupBy("arrival_id", "split").agg(
            F.count("*").alias("lines"), F.max("place").alias("last")
        )
        running_count = F.sum("lines").over(
            Window.partitionBy("arrival_id").orderBy("split")
        )
        joined_df = lines_df.join(
            materialize(splits_df.withColumn("shift", running_count - F.col("last"))),
            ["arrival_id", "split"],
        )
        return joined_df.select(
            "arrival_id", (F.col("place") + F.col("shift")).alias("file_line"), "text"
        )

    def names(self) -> dict[str, Column]:
        """Split the `path` column into `sender` (empty for files in the root) and `file_name` (the remainder)."""
        relative_path = F.substr("path", F.lit(len(self.root) + 2))
        parts = (
            F.regexp_extract(relative_path, "(?s)^(?:([^/]*)/)?(.*)", group)
            for group in (1, 2)
        )
        return dict(zip(("sender", "file_name"), parts, strict=True))


def read_paths(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Recursively read the given files or directories, treating glob characters as literals."""
    return reader.option("recursiveFileLookup", True).load(
        [escape_glob(path) for path in paths]
    )


def source_path() -> Column:
    """Return each row's source file path, URL-decoded to match `DropFolder.files`."""
    return F.url_decode(replace_text("_metadata.file_path", "+", "%2B"))


def arrival_id(path: Column, length: Column, modification_time: Column) -> Column:
    """Return a file ID that is stable across runs unless the file is replaced."""
    return F.xxhash64(path, length, modification_time)
