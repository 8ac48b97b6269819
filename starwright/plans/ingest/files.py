"""File ingestion: the arrival manifest, staging loads, integrity checks and retention."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure, make_table_load
from starwright.functions.columns import with_column_no_pushdown, first_matching_label
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import (
    get_earliest_records,
    get_latest_records,
    with_canonical_id,
)
from starwright.operators.ordered import (
    following,
    with_window_measures,
    position,
    previous,
)
from starwright.operators.sizing import ensure_parallelism, shuffle_partitions
from starwright.plans.ledger import DAY_END, conform_lines
from starwright.plans.setup import (
    quarantine_table_for,
    raw_table_for,
    read_table,
    create_sandbox_warehouse,
)
from starwright.sources.files import (
    ARRIVAL_ORDER,
    FILE_KEY,
    LINE_COLUMNS,
    delimited_lines,
    explode_lines,
    file_bytes,
    file_lines,
    read_file_arrivals,
    parse_delimited,
    parse_json_lines,
    with_checksum,
)
from starwright.sources.folders import DropFolder
from starwright.sources.schemas import FILE_ARRIVALS
from starwright.sources.table import Table
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Snapshot, Transaction

PACKAGE = "pkg_file_intake"

DELIMITED_CHANNEL = "sftp"
JSON_CHANNEL = "blob"

# Lines of files above this size are repartitioned so that all tasks parse them, not just the one that read the file.
LARGE_FILE_BYTES = 4 * 2**20

RAW_FILES = raw_table_for(FILE_ARRIVALS)
REJECTED_FILES = quarantine_table_for(FILE_ARRIVALS)
MANIFEST = Table(
    "staging/file_manifest",
    arrival_id="bigint",
    sender="string",
    file_name="string",
    arrived_datetime="timestamp_ntz",
    bytes="bigint",
    sha256="string",
    verdict="string",
    replay_of="bigint",
)
LOADED_DROPS = Table(
    "admin/loaded_file_drops", arrival_id="bigint", sha256="string", bytes="bigint"
)
# Files in a drop folder that Spark cannot read because their names start with `_` or `.`.
SKIPPED_FILES = Table("quarantine/skipped_files", path="string")
RETENTION_LOG = Table(
    "admin/retention_log",
    arrival_id="bigint",
    sender="string",
    file_name="string",
    action="string",
    is_latest="boolean",
    bytes="bigint",
    swept_datetime="timestamp_ntz",
)
LAST_SWEEP = RETENTION_LOG.at("admin/last_retention_sweep")


@dataclass(frozen=True)
class LineFormat:
    """A line-based file format: its splitter, its parser and its staging and quarantine tables."""

    name: str
    split: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]

    @property
    def staged(self) -> Table:
        """The staging table for valid, typed lines."""
        return Table(
            f"staging/{self.name}", arrival_id="bigint", file_line="int", **LINE_COLUMNS
        )

    @property
    def rejected(self) -> Table:
        """The quarantine table for invalid lines, with their raw text and rejection reason."""
        return Table(
            f"quarantine/{self.name}",
            arrival_id="bigint",
            file_line="int",
            text="string",
            reason="string",
        )

    def load(
        self,
        write: Callable[[Table, DataFrame], int],
        arrivals: DataFrame,
        selected_files: DataFrame,
    ) -> ActionCounts:
        """Parse the selected arrivals, writing valid lines to staging and invalid lines to quarantine.

        `selected_files` is a materialised table of arrival IDs and file sizes.
        """

        def split_files(files: DataFrame) -> DataFrame:
            return self.split(
                ensure_parallelism(arrivals.join(files, "arrival_id", "left_semi"))
            )

        is_large = F.col("bytes") > LARGE_FILE_BYTES
        lines = split_files(selected_files.filter(~is_large))
        if not (large_files := selected_files.filter(is_large)).isEmpty():
            lines = lines.union(
                split_files(large_files).repartition(
                    shuffle_partitions(lines), "arrival_id", "file_line"
                )
            )
        return self.load_lines(write, lines)

    def load_lines(
        self, write: Callable[[Table, DataFrame], int], lines: DataFrame
    ) -> ActionCounts:
        """Parse numbered lines, writing valid ones to staging and invalid ones to quarantine."""
        parsed = materialize(self.parse(lines))
        write(self.rejected, parsed.filter("reason IS NOT NULL"))
        return ActionCounts(
            inserted=write(self.staged, conform_lines(parsed.filter("reason IS NULL")))
        )

    def all_lines(self, snapshot: Snapshot) -> DataFrame:
        """Return the union of staged and quarantined lines with a `valid` flag."""
        staged = snapshot.read(self.staged).withColumn("valid", F.lit(True))
        rejected = snapshot.read(self.rejected).withColumn("valid", F.lit(False))
        lines = staged.unionByName(rejected, allowMissingColumns=True)
        return lines.select("arrival_id", "file_line", "valid", *LINE_COLUMNS)


DELIMITED = LineFormat("file_drop_lines", delimited_lines, parse_delimited)
JSON_LINES = LineFormat("blob_lines", explode_lines, parse_json_lines)


def checksum_failure_conditions() -> dict[str, Column]:
    """Map each checksum failure reason to its condition on the output of `with_checksum`."""
    return {
        "unsigned": F.col("declared_sha256").isNull(),
        "mismatch": ~F.col("verified"),
    }


def land_files(transaction: Transaction, arrivals: DataFrame) -> ActionCounts:
    """Log new arrivals in the manifest, quarantine checksum failures and replays, and land the rest."""
    manifest = transaction.read(MANIFEST)
    # Hash the content once and drop it, so replay detection only processes narrow rows.
    checksums = materialize(
        with_checksum(arrivals.join(manifest, "arrival_id", "left_anti")).drop(
            "content"
        )
    )
    previously_accepted = manifest.filter("verdict = 'accepted'")
    resolved = with_canonical_id(
        checksums,
        "sha256",
        ARRIVAL_ORDER,
        F.col("verified"),
        previously_accepted,
        "first_id",
    )
    is_replay = F.col("first_id") != F.col("arrival_id")
    status = first_matching_label(
        {**checksum_failure_conditions(), "replay": is_replay}, otherwise="accepted"
    )
    replay_of = F.when(is_replay, F.col("first_id"))
    transaction.append(
        MANIFEST, resolved.withColumns({"verdict": status, "replay_of": replay_of})
    )

    rejected = (
        transaction.written(MANIFEST)
        .filter("verdict != 'accepted'")
        .selectExpr("arrival_id", "verdict AS reason")
    )
    transaction.append(REJECTED_FILES, arrivals.join(rejected, "arrival_id"))
    excluded_ids = rejected.select("arrival_id").union(manifest.select("arrival_id"))
    return ActionCounts(
        inserted=transaction.append(
            RAW_FILES, arrivals.join(excluded_ids, "arrival_id", "left_anti")
        )
    )


def load_file_drops(transaction: Transaction, source: DataFrame | str) -> ActionCounts:
    """Load verified delimited files into staging from an arrivals DataFrame or a folder path.

    Files are deduplicated by checksum, so the same content is never loaded twice.
    """
    if isinstance(source, str):
        source = read_file_arrivals(
            _open_folder(transaction, source), DELIMITED_CHANNEL
        )
    arrivals = source.filter(F.col("channel") == DELIMITED_CHANNEL)
    verified = (
        with_checksum(arrivals)
        .filter("verified")
        .select("sha256", *ARRIVAL_ORDER, "bytes")
    )
    first_arrivals = get_earliest_records(verified, ["sha256"], ARRIVAL_ORDER)
    transaction.append(
        LOADED_DROPS,
        first_arrivals.join(transaction.read(LOADED_DROPS), "sha256", "left_anti"),
    )
    return DELIMITED.load(
        transaction.append, arrivals, transaction.written(LOADED_DROPS)
    )


def load_blobs(transaction: Transaction, source: DataFrame | str) -> ActionCounts:
    """Overwrite staging with the latest version of each JSON Lines blob from an arrivals DataFrame or a folder path."""
    if isinstance(source, str):
        lines = _open_folder(transaction, source).numbered_lines()
        return JSON_LINES.load_lines(
            transaction.replace, lines.filter(F.col("text") != "")
        )
    arrivals = source.filter(F.col("channel") == JSON_CHANNEL)
    versions = arrivals.select(*FILE_KEY, *ARRIVAL_ORDER, file_bytes().alias("bytes"))
    return JSON_LINES.load(
        transaction.replace,
        arrivals,
        materialize(get_latest_records(versions, FILE_KEY, ARRIVAL_ORDER)),
    )


def _open_folder(transaction: Transaction, root: str) -> DropFolder:
    folder = DropFolder(transaction.spark, root)
    if folder.skipped:
        skipped = SKIPPED_FILES.rows(
            transaction.spark, [{"path": path} for path in folder.skipped]
        )
        transaction.append(
            SKIPPED_FILES, skipped.subtract(transaction.read(SKIPPED_FILES))
        )
    return folder


def sweep_raw_files(
    transaction: Transaction,
    at: datetime,
    keep: timedelta = timedelta(days=90),
    keep_replaced: timedelta = timedelta(days=30),
) -> ActionCounts:
    """Apply the retention policy to the raw files and record the action taken for each version.

    Versions older than `keep`, or superseded more than `keep_replaced` ago, are expired and logged. Their
    folder is no longer published, but physical deletion is left to the storage system's lifecycle policy,
    so a sweep run with the wrong date can still be rolled back.
    """
    files = transaction.read(RAW_FILES)
    versions = files.select(*FILE_KEY, *ARRIVAL_ORDER, file_bytes().alias("bytes"))
    versions = with_window_measures(
        versions, FILE_KEY, ARRIVAL_ORDER, {"replaced": following("arrived_datetime")}
    )
    expiry_conditions = {
        "expire_age": F.col("arrived_datetime") < moment(at - keep),
        "expire_replaced": F.col("replaced") < moment(at - keep_replaced),
    }
    retention_columns = {
        "action": first_matching_label(expiry_conditions, otherwise="keep"),
        "is_latest": F.col("replaced").isNull(),
        "swept_datetime": moment(at),
    }
    transaction.replace(LAST_SWEEP, versions.withColumns(retention_columns))
    expired = transaction.read(LAST_SWEEP).filter("action != 'keep'")
    transaction.replace(RAW_FILES, files.join(expired, "arrival_id", "left_anti"))
    return ActionCounts(deleted=transaction.append(RETENTION_LOG, expired))


LAND_FILES = Procedure("ingest.land_files", make_table_load(FILE_ARRIVALS, land_files))
LOAD_FILE_DROPS = Procedure(
    "ingest.load_file_drops", make_table_load(FILE_ARRIVALS, load_file_drops)
)
LOAD_BLOBS = Procedure("ingest.load_blobs", make_table_load(FILE_ARRIVALS, load_blobs))
SWEEP_RAW_FILES = Procedure("ingest.sweep_raw_files", sweep_raw_files)


def file_arrival_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival with its size, checksum and status: accepted, replay, mismatch or unsigned."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FILE_ARRIVALS])
    LAND_FILES.run(warehouse, PACKAGE)
    return warehouse.read(MANIFEST)


def file_drop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of verified delimited files, with typed values if valid and nulls if quarantined."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FILE_ARRIVALS])
    LOAD_FILE_DROPS.run(warehouse, PACKAGE)
    return DELIMITED.all_lines(warehouse.snapshot())


def blob_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each JSON Lines blob's latest version, with typed values if valid and nulls if quarantined."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FILE_ARRIVALS])
    LOAD_BLOBS.run(warehouse, PACKAGE)
    return JSON_LINES.all_lines(warehouse.snapshot())


def file_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible tampering: arrivals whose checksum differs from the previous version of the same file."""
    files = with_checksum(read_table(spark, data_dir, FILE_ARRIVALS))
    arrivals = files.select(*FILE_KEY, *ARRIVAL_ORDER, "sha256", "bytes")
    measures = {
        "version": position(),
        "before": previous(F.struct("arrival_id", "sha256", "bytes")),
    }
    previous_version = F.col("before")
    return (
        with_window_measures(arrivals, FILE_KEY, ARRIVAL_ORDER, measures)
        .filter(F.col("sha256") != previous_version["sha256"])
        .select(
            "arrival_id",
            *FILE_KEY,
            F.col("version").cast("int"),
            previous_version["arrival_id"].alias("previous_arrival_id"),
            "sha256",
            previous_version["sha256"].alias("previous_sha256"),
            (F.col("bytes") - previous_version["bytes"]).alias("bytes_change"),
        )
    )


def file_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent truncation: files whose row count differs from the count declared by the sender."""
    header_lines = (F.col("channel") == DELIMITED_CHANNEL).cast("int")
    data_lines = F.filter(
        file_lines(), lambda line, index: (index >= header_lines) & (line != "")
    )
    files = read_table(spark, data_dir, FILE_ARRIVALS).filter(
        F.col("declared_rows").isNotNull()
    )
    row_counts = with_column_no_pushdown(
        files, "found_rows", F.size(data_lines).cast("bigint")
    )
    missing_rows = F.col("declared_rows") - F.col("found_rows")
    mismatches = row_counts.filter(missing_rows != 0)
    return mismatches.select(
        "arrival_id",
        *FILE_KEY,
        "declared_rows",
        "found_rows",
        missing_rows.alias("missing_rows"),
    )


def raw_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file version's retention action: keep, expire by age (90 days) or expire as superseded (30 days)."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FILE_ARRIVALS])
    with warehouse.transaction() as transaction:
        transaction.point(RAW_FILES, transaction.folders(FILE_ARRIVALS))
    SWEEP_RAW_FILES.run(warehouse, PACKAGE, at=DAY_END)
    return warehouse.read(LAST_SWEEP).select(
        "arrival_id", "action", "is_latest", "bytes"
    )
