"""Bucketed Parquet directories, which can be joined on the bucket column without a shuffle.

Spark supports bucketing only for catalog tables, so a directory is temporarily registered in the catalog while it
is written or opened. The bucket spec is encoded in the directory name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starwright.storage.scratch import parquet_codec


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by `column` into `count` buckets."""

    column: str
    count: int

    @classmethod
    def of(cls, folders: Sequence[str]) -> BucketSpec | None:
        """Parse the spec from the directory name, or return None unless the table is a single bucketed directory."""
        match = (
            re.search(r"-in-(\d+)-buckets-by-(\w+)$", folders[0])
            if len(folders) == 1
            else None
        )
        return cls(match[2], int(match[1])) if match else None

    def write(self, df: DataFrame, path_prefix: str) -> str:
        """Write `df` to a new bucketed directory starting with `path_prefix` and return its path.

        Each task writes one file per bucket in its partition, so `df` should already be partitioned as by `gather`.
        """
        folder = f"{path_prefix}-in-{self.count}-buckets-by-{self.column}"
        with _temporary_table_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, self.column)
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=folder,
                compression=parquet_codec(df.sparkSession),
            )
        return folder

    def read(self, spark: SparkSession, ddl: str, folder: str) -> DataFrame:
        """Read a bucketed directory created by `write`."""
        bucket_clause = f"CLUSTERED BY (`{self.column}`) INTO {self.count} BUCKETS"
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({ddl}) USING parquet {bucket_clause} LOCATION :folder",
                {"folder": folder},
            )
            return spark.table(table_name)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.column)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"starwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
