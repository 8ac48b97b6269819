"""Table definitions with explicit schemas. The library never uses schema inference."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import select_and_cast
from starwright.functions.hashing import pack_hash, unpack_hash

BATCH_BYTES = 256 * 2**30


class Table:
    """A table's warehouse path (`layer/name`) and schema (column name to Spark type)."""

    def __init__(self, path: str, /, **columns: str) -> None:
        self.path = path
        self.columns = columns
        self.partition: str | None = None
        self.hashes: Callable[[], Mapping[str, Column]] = dict

    def __repr__(self) -> str:
        return f"Table({self.path!r})"

    @property
    def name(self) -> str:
        """The table name without the layer prefix."""
        return self.path.rpartition("/")[2]

    @property
    def is_landing(self) -> bool:
        """Whether the table comes from an external source rather than the warehouse's own jobs."""
        return self.path.startswith("landing/")

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within an input directory."""
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def at(self, path: str, /, **extra_columns: str) -> Table:
        """Return a table at `path` with the same columns plus any `extra_columns`."""
        return Table(path, **self.columns, **extra_columns)

    def partitioned(self, expression: str) -> Table:
        """Return a copy partitioned by a SQL expression that evaluates to a date or a number."""
        table = self.at(self.path)
        table.partition, table.hashes = expression, self.hashes
        return table

    def hashed_by(self, build_hashes: Callable[[], Mapping[str, Column]]) -> Table:
        """Return a copy that uses `build_hashes` to derive its hash columns from the other columns."""
        table = self.at(self.path)
        table.partition, table.hashes = self.partition, build_hashes
        return table

    def pack(self, rows: DataFrame) -> DataFrame:
        """Set missing or recomputable hashes to empty strings. Input columns must have the declared types.

        Hashes do not compress in a shuffle, where they would take more space than all other columns.
        """
        hash_exprs = self.hashes()
        packed_cols = {
            name: pack_hash(F.col(name), expr)
            for name, expr in hash_exprs.items()
            if name in rows.columns
        }
        return rows.withColumns(dict.fromkeys(hash_exprs, F.lit("")) | packed_cols)

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Recompute the hashes cleared by `pack`."""
        return rows.withColumns(
            {
                name: unpack_hash(F.col(name), expr)
                for name, expr in self.hashes().items()
            }
        )

    @property
    def partition_label(self) -> Column:
        """Each row's partition value as a string; empty for an unpartitioned table."""
        return (
            F.expr(f"coalesce(string({self.partition}), 'none')")
            if self.partition
            else F.lit("")
        )

    def types_of(self, *names: str) -> dict[str, str]:
        """Map the given columns to their types, for reuse in another table definition."""
        return {name: self.columns[name] for name in names}

    def location(self, data_dir: str) -> str:
        """Return the table's path under the input directory."""
        return f"{data_dir.rstrip('/')}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input directory."""
        return spark.read.schema(self.ddl).parquet(self.location(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, limiting each micro-batch by file count or size."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        # A plain path must be a directory, whereas a glob can also match a single file.
        pattern = f"{data_dir.rstrip('/')}/{{{self.file_name}}}"
        return spark.readStream.schema(self.ddl).options(**rate_limit).parquet(pattern)

    def check_names(self, names: Iterable[str]) -> None:
        """Raise `ValueError` if any of the column names is not in the schema."""
        if unknown_columns := set(names) - self.columns.keys():
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return select_and_cast(rows, self.columns)

    def rows(
        self, spark: SparkSession, records: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Create a single-partition DataFrame from a few records, such as log entries. Omitted columns are null."""
        self.check_names(name for record in records for name in record)
        # A single JSON literal needs no Python worker and avoids time zone conversion.
        json_literal = F.lit(json.dumps(list(records), default=str))
        parsed = F.from_json(
            json_literal, f"array<struct<{self.ddl}>>", {"mode": "FAILFAST"}
        )
        return spark.range(1, numPartitions=1).select(F.inline(parsed))

    def row(self, spark: SparkSession, /, **values: object) -> DataFrame:
        """Create a single-row DataFrame from the given values. Omitted columns are null."""
        return self.rows(spark, [values])

    def empty(self, spark: SparkSession) -> DataFrame:
        """Create an empty DataFrame with the table's schema."""
        return self.row(spark).limit(0)
