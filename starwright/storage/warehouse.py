"""Atomic commits for plain Parquet tables.

Every write goes to a new folder, `<root>/<layer>/<table>/<random id>`. Readers do not list those folders:
they use the latest manifest in `<root>/_published`, which lists the folders of each table. Adding a manifest
commits all the writes of a transaction atomically, so a job that fails or is killed before that point
has no visible effect and needs no cleanup. Committed data is never overwritten or deleted.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.operators.sieve import split_by_bloom_filter
from starwright.operators.sizing import fits_broadcast
from starwright.sources.table import Table
from starwright.storage.buckets import BucketSpec
from starwright.storage.filesystem import Location
from starwright.storage.scratch import parquet_codec, scratch_scope

PARTITION = "partition"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has committed a change to a table or bookmark that this transaction overwrites."""


class Snapshot:
    """The tables of a warehouse at one version, along with the bookmarks that track job progress."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, list[str]],
        bookmarks: dict,
    ) -> None:
        self.spark = spark
        self.version = version
        self.tables = tables
        self.bookmarks = bookmarks

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.path in self.tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, oldest first."""
        return self.tables.get(table.path, [])

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. A missing table reads as empty, unless it is a landing table."""
        if table.is_landing and not self.has(table):
            raise LookupError(f"{table.name} has not been delivered")
        if partitions is None:
            return self._scan(table, self.folders(table))
        # Attached or appended folders are unpartitioned and may contain rows from any partition.
        folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) in {"", *partitions}
        ]
        rows = self._scan(table, folders)
        return (
            rows
            if all(map(_parse_partition_value, folders))
            else rows.where(table.partition_label.isin(list(partitions)))
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if bucket_spec := BucketSpec.of(folders):
            return bucket_spec.read(self.spark, table.ddl, *folders)
        return (
            self.spark.read.schema(table.ddl).parquet(*folders)
            if folders
            else table.empty(self.spark)
        )


class Transaction(Snapshot):
    """A set of writes that is invisible to other readers until committed. A transaction reads its own writes."""

    def __init__(self, root: str, start: Snapshot) -> None:
        super().__init__(
            start.spark, start.version, dict(start.tables), dict(start.bookmarks)
        )
        self._root = root
        self.start = start
        self._replaced: set[str] = set()
        self._consolidated: set[str] = set()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table.path, [])

    def point(self, table: Table, folders: Iterable[str]) -> None:
        """Register existing Parquet files or folders as the table's contents, without copying them."""
        self.tables[table.path] = list(folders)
        self._replaced.add(table.path)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        file_format: str = "parquet",
        **options: str,
    ) -> int:
        """Overwrite the table with `rows` and return the row count. Non-Parquet formats are for exports."""
        if table.partition:
            return self.replace_partitions(
                table,
                rows,
                {_parse_partition_value(folder) for folder in self.folders(table)},
            )
        folder = self._new_folder(table)
        row_count = _write(table.conform(rows), folder, file_format, **options)
        self.point(table, [folder])
        return row_count

    def replace_bucketed(
        self, table: Table, rows: DataFrame, bucket_spec: BucketSpec
    ) -> None:
        """Overwrite the table with bucketed data so that later joins can avoid a shuffle."""
        self.point(
            table, [bucket_spec.write(table.conform(rows), self._new_folder(table))]
        )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows to the table and return the number written."""
        folder = self._new_folder(table)
        row_count = _write(table.conform(rows), folder)
        self.tables[table.path] = self.folders(table) + ([folder] if row_count else [])
        return row_count

    def append_entry(self, table: Table, /, **values: object) -> None:
        """Append one row to a log table, using PyArrow to avoid the cost of a Spark job. Omitted columns are null."""
        table.check_names(values)
        folder = self._new_folder(table)
        buffer = io.BytesIO()
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        pq.write_table(pa.Table.from_pylist([values], schema), buffer)
        Location(self.spark, f"{folder}/entry.parquet").write_new(buffer.getvalue())
        self.tables[table.path] = [*self.folders(table), folder]

    def require_column(self, table: Table, name: str) -> bool:
        """Require this column in all later writes to the table. Return False if it was already required."""
        required_columns = self.bookmarks.get(
            bookmark := f"columns added to {table.path}", []
        )
        self.bookmarks[bookmark] = sorted({*required_columns, name})
        return name not in required_columns

    def replace_partitions(
        self, table: Table, rows: DataFrame, emptied: Collection[str] = ()
    ) -> int:
        """Overwrite the partitions present in `rows` or listed in `emptied`, leaving the others untouched."""
        return self._write_partitions(
            table,
            _rebalance_by_partition(table, table.pack(table.conform(rows))),
            emptied,
        )

    def amend(
        self,
        table: Table,
        replaced_keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the rows matching `replaced_keys` and insert `rows`. Both inputs should be materialized.

        Only the affected `partitions` are rewritten; they are computed if not provided. When there are few keys
        relative to the table size, almost no retained rows are shuffled. Unpartitioned data is rewritten into the
        table's declared partitions, and bucketing is preserved.
        """
        self.amend_packed(
            table, replaced_keys, table.pack(table.conform(rows)), partitions
        )

    def amend_packed(
        self,
        table: Table,
        replaced_keys: DataFrame,
        packed: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Apply `amend` to rows already packed by `Table.pack`."""
        key_columns = replaced_keys.columns
        partition_expr = table.partition_label
        folders = self.folders(table)
        retained = self.read(table).join(replaced_keys, key_columns, "left_anti")
        rows = table.unpack(packed)
        if bucket_spec := BucketSpec.of(folders):
            self.replace_bucketed(
                table,
                bucket_spec.gather(retained).unionByName(
                    bucket_spec.gather(rows), True
                ),
                bucket_spec,
            )
        elif not table.partition:
            self.replace(table, table.conform(retained).union(table.conform(rows)))
        elif not folders or not all(map(_parse_partition_value, folders)):
            merged = _pack_excluding_replaced(
                table, self.read(table), replaced_keys
            ).union(table.conform(packed))
            self._write_partitions(
                table,
                _rebalance_by_partition(table, merged),
                set(map(_parse_partition_value, folders)),
            )
        else:
            if partitions is None:
                partition_values = (
                    self.read(table)
                    .join(replaced_keys, key_columns, "left_semi")
                    .select(partition_expr)
                    .union(rows.select(partition_expr))
                )
                partitions = [
                    value for (value,) in partition_values.distinct().collect()
                ]
            retained = _pack_excluding_replaced(
                table, self.read(table, partitions), replaced_keys
            )
            partitioned = retained.withColumn(PARTITION, partition_expr).union(
                _rebalance_by_partition(table, packed)
            )
            self._write_partitions(table, partitioned, partitions)

    def consolidate(self, table: Table, rows: DataFrame | None) -> None:
        """Replace the rows visible to this transaction with `rows`, if any, preserving concurrent appends."""
        self.point(table, [])
        self._consolidated.add(table.path)
        if rows is not None:
            self.append(table, rows)

    def compact(self, table: Table, most_folders: int) -> None:
        """Compact the newest folders if the table exceeds `most_folders`. Do not use on tables read by `take_unread`.

        An older folder is included only once the newer ones add up to its size, so a row is rewritten O(log n) times.
        """
        folders = self.folders(table)
        if len(folders) > most_folders:
            sizes = [Location(self.spark, folder).size() for folder in folders]
            split_index = next(
                (i for i in range(most_folders - 1) if sizes[i] <= sum(sizes[i + 1 :])),
                most_folders - 1,
            )
            self.point(table, folders[:split_index])
            self.append(table, self._scan(table, folders[split_index:]))

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this transaction has written to a table."""
        initial_folders = set(self.start.folders(table))
        return self._scan(
            table,
            [folder for folder in self.folders(table) if folder not in initial_folders],
        )

    def take_unread(self, table: Table, consumer: str) -> DataFrame:
        """Read the rows added to an append-only table since the consumer's bookmark, and advance the bookmark."""
        unread = self.unread_folders(table, consumer)
        self.bookmarks[f"{consumer} has read {table.path}"] = len(self.folders(table))
        return self._scan(table, unread)

    def unread_folders(self, table: Table, consumer: str) -> list[str]:
        """Return the folders that `take_unread` would read, one per append."""
        return self.folders(table)[
            self.bookmarks.get(f"{consumer} has read {table.path}", 0) :
        ]

    def take_changed_partitions(self, table: Table, consumer: str) -> set[str] | None:
        """Return the partitions changed since the consumer's bookmark (None if unknown), and advance the bookmark."""
        bookmark = f"{consumer} has read {table.path}"
        previous = self.bookmarks.get(bookmark)
        current = {
            _parse_partition_value(folder): zlib.crc32(folder.encode())
            for folder in self.folders(table)
        }
        self.bookmarks[bookmark] = current
        if previous is None or "" in {*previous, *current}:
            return None
        return {partition for partition, _ in previous.items() ^ current.items()}

    def applied_to(self, latest: Snapshot) -> Snapshot:
        """Rebase onto `latest` and return the next snapshot. Appends never conflict with other jobs; overwrites can."""
        tables = dict(latest.tables)
        bookmarks = dict(latest.bookmarks)
        for path, folders in self.tables.items():
            initial_folders = self.start.tables.get(path, [])
            if path not in self._replaced:
                tables[path] = tables.get(path, []) + folders[len(initial_folders) :]
            elif (
                tables.get(path, [])[
                    : len(initial_folders) if path in self._consolidated else None
                ]
                == initial_folders
            ):
                tables[path] = folders + tables.get(path, [])[len(initial_folders) :]
            else:
                raise ConcurrentModificationError(f"{path} was changed by another job")
        for name, value in self.bookmarks.items():
            if value != self.start.bookmarks.get(name):
                if bookmarks.get(name) != self.start.bookmarks.get(name):
                    raise ConcurrentModificationError(
                        f"bookmark '{name}' was moved by another job"
                    )
                bookmarks[name] = value
        return Snapshot(self.spark, latest.version + 1, tables, bookmarks)

    def _write_partitions(
        self, table: Table, packed: DataFrame, emptied: Collection[str]
    ) -> int:
        folder = self._new_folder(table)
        # Sort before unpacking; otherwise the writer's own sort by partition would include the hash columns.
        row_count = _write(
            table.unpack(packed.sortWithinPartitions(PARTITION)),
            folder,
            partitionBy=PARTITION,
        )
        new_folders = [
            f"{folder}/{name}"
            for name in Location(self.spark, folder).names()
            if name.startswith(PARTITION)
        ]
        overwritten = {*emptied, *map(_parse_partition_value, new_folders)}
        self.point(
            table,
            [
                path
                for path in self.folders(table)
                if _parse_partition_value(path) not in overwritten
            ]
            + sorted(new_folders),
        )
        return row_count

    def _new_folder(self, table: Table) -> str:
        if (
            missing_columns := set(
                self.bookmarks.get(f"columns added to {table.path}", ())
            )
            - table.columns.keys()
        ):
            raise ValueError(
                f"{table.name} has gained {', '.join(sorted(missing_columns))}, which this job would drop"
            )
        return f"{self._root}/{table.path}/{uuid.uuid4().hex}"


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self._newest = self.version(0)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed under `root`."""
        return Location(spark, f"{root}/_published").exists()

    def version(self, number: int) -> Snapshot:
        """Return the snapshot with the given version number."""
        manifest = (
            json.loads(self._listing(number).read_text())
            if number
            else {"tables": {}, "bookmarks": {}}
        )
        return Snapshot(self.spark, number, manifest["tables"], manifest["bookmarks"])

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        latest = self._newest
        version, step = latest.version, 1
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        while step:
            if self._listing(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > latest.version:
            latest = self._newest = self.version(version)
        return latest

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Start a transaction on the latest snapshot."""
        return Transaction(self.root, self.snapshot())

    def publish(self, transaction: Transaction) -> None:
        """Commit all the writes of a transaction atomically."""
        while True:
            next_snapshot = transaction.applied_to(self.snapshot())
            temp_manifest = Location(
                self.spark, f"{self.root}/_published/{uuid.uuid4().hex}.draft"
            )
            temp_manifest.write_new(
                json.dumps(
                    {
                        "tables": next_snapshot.tables,
                        "bookmarks": next_snapshot.bookmarks,
                    },
                    indent=1,
                )
            )
            if temp_manifest.rename_if_free(self._listing(next_snapshot.version)):
                self._newest = next_snapshot
                return
            temp_manifest.remove()
            if not self._listing(next_snapshot.version).exists():
                raise OSError(
                    f"could not publish version {next_snapshot.version} of {self.root}"
                )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits if the block succeeds. Scratch data is always cleaned up."""
        with scratch_scope():
            transaction = self.begin()
            yield transaction
            self.publish(transaction)

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """Return committed folders under the root that the last `keep_versions` versions no longer reference.

        The library never deletes committed data; pass this list to your storage retention process.
        """
        latest_version = self.snapshot().version
        oldest_retained = max(latest_version - max(keep_versions, 1), 0) + 1

        def collect_folders(versions: range) -> set[str]:
            return {
                folder
                for version in versions
                for folders in self.version(version).tables.values()
                for folder in folders
            }

        unreferenced = collect_folders(range(1, oldest_retained)) - collect_folders(
            range(oldest_retained, latest_version + 1)
        )
        return sorted(
            folder for folder in unreferenced if folder.startswith(f"{self.root}/")
        )

    def _listing(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_published/{version:010d}.json")


def _write(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: str
) -> int:
    observation = Observation()
    if file_format == "parquet":
        options.setdefault("compression", parquet_codec(rows.sparkSession))
    rows.observe(observation, F.count("*").alias("rows")).write.save(
        folder, file_format, **options
    )
    return observation.get["rows"]


def _pack_excluding_replaced(
    table: Table, rows: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    key_columns = replaced_keys.columns
    if fits_broadcast(replaced_keys) or table.hashes().keys() & key_columns:
        return table.pack(
            table.conform(rows.join(replaced_keys, key_columns, "left_anti"))
        )
    # The keys' source files may contain mostly inserts, so their size does not indicate how many rows are replaced.
    candidates, unmatched = split_by_bloom_filter(rows, replaced_keys, key_columns)
    # Use a left join and filter: Spark would push an anti join below the packing and shuffle the hash columns.
    flagged = table.pack(candidates).join(
        replaced_keys.distinct().withColumn("_replaced", F.lit(True)),
        key_columns,
        "left",
    )
    return table.pack(unmatched).union(
        table.conform(flagged.where(F.col("_replaced").isNull()))
    )


def _rebalance_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    return (
        table.conform(rows)
        .withColumn(PARTITION, table.partition_label)
        .hint("rebalance", PARTITION)
    )


def _parse_partition_value(folder: str) -> str:
    name = folder.rpartition("/")[2]
    return unquote(name.partition("=")[2]) if name.startswith(f"{PARTITION}=") else ""
