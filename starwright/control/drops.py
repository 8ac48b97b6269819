"""Declarative ingestion of CSV and JSON Lines files with a configurable schema."""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import first_matching_label, named_struct
from starwright.functions.hashing import sha256
from starwright.functions.payloads import with_json_object
from starwright.operators.actions import ActionCounts
from starwright.sources.folders import DropFolder, arrival_id, read_paths, source_path
from starwright.sources.table import Table
from starwright.storage.filesystem import Location, compute_checksums
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

CSV, JSON_LINES = "csv", "json"
LOADED = "loaded"
HIDDEN = "not loaded: Spark reads no file whose name begins with _ or ."

# Files up to this size are hashed as a single value, many per task. Larger files are streamed.
WHOLE_FILE_BYTES = 256 * 2**20
HEADER_BYTES = 2**20


@dataclass(frozen=True, kw_only=True)
class FileIngestion:
    """Appends the records of each new file under `folder` to a typed staging table.

    `formats` maps each sender to `csv` (with a header naming the columns in any order) or `json` (JSON Lines).
    In CSV, an empty field is null and `""` is an empty string. Records that cannot be parsed or lack a `required`
    value are quarantined. Each file is recorded once in the `manifest`, as loaded or with the reason it was skipped.
    """

    name: str
    folder: str
    formats: Mapping[str, str]
    columns: Mapping[str, str]
    required: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unsupported := set(self.formats.values()) - {CSV, JSON_LINES}:
            raise ValueError(
                f"{self.name} has the format {', '.join(sorted(unsupported))}, not {CSV} or {JSON_LINES}"
            )

    @property
    def table(self) -> Table:
        """The staging table of valid records, each with its source file."""
        return Table(
            f"staging/{self.name}", sender="string", file_name="string", **self.columns
        )

    @property
    def quarantine(self) -> Table:
        """The table of rejected records, with any parsed values, the `reason` and the `record_text`."""
        return self.table.at(
            f"quarantine/{self.name}", reason="string", record_text="string"
        )

    @property
    def manifest(self) -> Table:
        """The table that tracks every discovered file and its load status."""
        string_columns = dict.fromkeys(
            ("path", "sender", "file_name", "status", "sha256"), "string"
        )
        return Table(
            f"admin/{self.name}_files",
            arrival_id="bigint",
            **string_columns,
            bytes="bigint",
        )

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        folder = DropFolder(transaction.spark, self.folder)
        paths_by_header = defaultdict(list)
        entries = self._new_files(transaction, folder)
        for entry in entries:
            header = entry.pop("header")
            entry["status"] = entry["status"] or self._status(entry["sender"], header)
            if entry["status"] == LOADED:
                paths_by_header[header].append(entry["path"])
        entries += [{"path": path, "status": HIDDEN} for path in folder.skipped]
        entries_df = self.manifest.rows(transaction.spark, entries).withColumns(
            folder.names()
        )
        transaction.append(
            self.manifest, entries_df.subtract(transaction.read(self.manifest))
        )
        if not paths_by_header:
            return ActionCounts()
        raw_df = reduce(
            DataFrame.union,
            (
                self._read(transaction.spark, *group)
                for group in paths_by_header.items()
            ),
        )
        records_df = materialize(self._typed(raw_df, folder.names()))
        transaction.append(self.quarantine, records_df.filter("reason IS NOT NULL"))
        return ActionCounts(
            inserted=transaction.append(self.table, records_df.filter("reason IS NULL"))
        )

    def _new_files(self, transaction: Transaction, folder: DropFolder) -> list[dict]:
        """Return a manifest entry for each new file, including the `header` of CSV files.

        The list is collected to the driver, where Spark already holds a similar file listing for every read.
        """
        manifest_df = transaction.read(self.manifest)
        arrival_id_col = arrival_id(
            F.col("path"), F.col("length"), F.col("modificationTime")
        ).alias("arrival_id")
        listing_df = (
            folder.files()
            .select("path", arrival_id_col, F.col("length").alias("bytes"))
            .withColumns(folder.names())
        )
        changed_status = F.lit("not loaded: changed after it was loaded").alias(
            "status"
        )
        loaded_df = manifest_df.filter(F.col("status") == LOADED).select(
            "path", changed_status
        )
        new_files = (
            listing_df.join(manifest_df, "arrival_id", "left_anti")
            .join(loaded_df, "path", "left")
            .collect()
        )
        entries = {file.path: file.asDict() | {"header": None} for file in new_files}
        csv_senders = [
            sender for sender, file_format in self.formats.items() if file_format == CSV
        ]
        if small_files := [
            file.path for file in new_files if file.bytes <= WHOLE_FILE_BYTES
        ]:
            header = F.when(
                folder.names()["sender"].isin(csv_senders),
                F.substring_index("content", "\n", 1),
            )
            contents_df = read_paths(
                transaction.spark.read.format("binaryFile"), small_files
            )
            for file in contents_df.select(
                "path", sha256("content").alias("sha256"), header.alias("header")
            ).collect():
                entries[file.path] |= file.asDict()
        if large_files := [
            file.path for file in new_files if file.bytes > WHOLE_FILE_BYTES
        ]:
            for path, checksum in compute_checksums(
                transaction.spark, large_files
            ).items():
                entries[path]["sha256"] = checksum
        for file in new_files:
            if file.bytes > WHOLE_FILE_BYTES and file.sender in csv_senders:
                leading_bytes = Location(transaction.spark, file.path).read_start(
                    HEADER_BYTES
                )
                entries[file.path]["header"] = leading_bytes.partition(b"\n")[0].decode(
                    errors="replace"
                )
        return list(entries.values())

    def _status(self, sender: str, header: str | None) -> str:
        if sender not in self.formats:
            return "not loaded: its sender is not declared"
        missing_columns = [
            name
            for name in self.columns
            if header is not None and name not in _parse_header(header)
        ]
        return (
            f"not loaded: its header lacks {', '.join(missing_columns)}"
            if missing_columns
            else LOADED
        )

    def _read(
        self, spark: SparkSession, header: str | None, paths: Sequence[str]
    ) -> DataFrame:
        """Read each record's `path`, raw `text` (if available) and string `fields` (null for a malformed record)."""
        path = source_path().alias("path")
        if header is None:
            lines_df = read_paths(
                spark.read.format("text").option("lineSep", "\n"), paths
            )
            non_blank_df = lines_df.filter(F.col("value").rlike(r"\S")).select(
                path, F.col("value").alias("text")
            )
            parsed_df = with_json_object(
                non_blank_df, "fields", "text", dict.fromkeys(self.columns, "string")
            )
            return parsed_df.withColumn("fields", F.col("fields").dropFields("_seal"))
        header_columns = _parse_header(header)
        options = {
            "header": True,
            "multiLine": True,
            "escape": '"',
            # Spark reads a quoted empty string as null unless nullValue is set to a distinct sentinel.
            "nullValue": uuid.uuid4().hex,
            # Without these two options, the parser drops NUL characters next to a line break or a quote.
            **({} if header.endswith("\r") else {"lineSep": "\n"}),
            "charToEscapeQuoteEscaping": "\uffff",
        }
        schema = ", ".join(
            [
                *(f"c{index} string" for index in range(len(header_columns))),
                "_corrupt_record string",
            ]
        )
        csv_df = read_paths(
            spark.read.format("csv").options(**options).schema(schema), paths
        )
        fields = named_struct(
            **{name: f"c{header_columns.index(name)}" for name in self.columns}
        )
        corrupt_record = F.col("_corrupt_record")
        return csv_df.select(
            path,
            corrupt_record.alias("text"),
            F.when(corrupt_record.isNull(), fields).alias("fields"),
        )

    def _typed(
        self, raw_df: DataFrame, file_metadata: Mapping[str, Column]
    ) -> DataFrame:
        fields = F.col("fields")
        values = {
            name: fields[name].try_cast(dtype) for name, dtype in self.columns.items()
        }
        reject_conditions = {
            "malformed record": fields.isNull(),
            **{
                f"unreadable {name}": fields[name].isNotNull() & value.isNull()
                for name, value in values.items()
            },
            **{f"missing {name}": fields[name].isNull() for name in self.required},
        }
        reason = first_matching_label(reject_conditions)
        record_text = F.when(reason.isNotNull(), F.coalesce("text", F.to_json(fields)))
        columns = {
            **file_metadata,
            **values,
            "reason": reason,
            "record_text": record_text,
        }
        return raw_df.select(*(value.alias(name) for name, value in columns.items()))


def _parse_header(header: str) -> list[str]:
    return [
        name.strip()
        for name in next(csv.reader(header.removeprefix("\N{BOM}").splitlines()), [])
    ]
