"""Read file drops, verify checksums and parse ledger lines from delimited text or JSON Lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import any_of, first_matching_label, named_struct
from starwright.functions.hashing import sha256
from starwright.functions.payloads import (
    PARSER_LIMIT_MESSAGE,
    json_integer,
    json_string,
    may_exceed_parser_limits,
    with_json_object,
)
from starwright.functions.text import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    INTEGER_PATTERN,
    ascii_lower,
    replace_text,
    strict_cast,
)
from starwright.sources.folders import DropFolder, arrival_id
from starwright.sources.schemas import FILE_ARRIVALS

CHECKSUM_SUFFIX = ".sha256"
ARRIVAL_ORDER = ["arrived_datetime", "arrival_id"]
FILE_KEY = ["sender", "file_name"]

LINE_COLUMNS = {
    "journal_no": "string",
    "line_no": "int",
    "gl_string": "string",
    "posted_date": "date",
    "amount": "decimal(18,2)",
}


def read_file_arrivals(folder: DropFolder, channel: str) -> DataFrame:
    """Read a drop folder's files as arrival records.

    Each file is read whole by a single task, so Spark rejects files over 2 GB. The declared checksum is the
    first token of the `<file>.sha256` sidecar file, in `sha256sum` format.
    """
    files = folder.files()
    path = F.col("path")
    text = F.col("content").cast("string")
    is_checksum = path.endswith(CHECKSUM_SUFFIX)
    checksums = files.filter(is_checksum).select(
        F.left(path, F.length(path) - len(CHECKSUM_SUFFIX)).alias("path"),
        F.regexp_extract(text, r"\S+", 0).alias("declared_sha256"),
    )
    metadata = {
        "arrival_id": arrival_id(path, F.col("length"), F.col("modificationTime")),
        "channel": F.lit(channel),
        **folder.names(),
        "arrived_datetime": F.col("modificationTime"),
        "declared_rows": F.lit(None),
    }
    return FILE_ARRIVALS.conform(
        files.filter(~is_checksum).join(checksums, "path", "left").withColumns(metadata)
    )


def with_checksum(arrivals: DataFrame) -> DataFrame:
    """Add `bytes`, `sha256` and a `verified` flag that is true if the computed checksum matches the declared one."""
    hashed = arrivals.withColumns({"bytes": file_bytes(), "sha256": sha256("content")})
    return hashed.withColumn(
        "verified", ascii_lower("declared_sha256").eqNullSafe(F.col("sha256"))
    )


def file_bytes() -> Column:
    """Return the size of a file's content in UTF-8 bytes."""
    return F.octet_length("content").cast("bigint")


def file_lines() -> Column:
    """Split a file's content on LF or CRLF. The resulting array always ends with an empty string."""
    return F.split(F.concat("content", F.lit("\n")), "\r?\n")


def explode_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Explode files into one row per non-empty line, with its `text` and 1-based line number `file_line`."""
    lines = files.select(
        "arrival_id", *carried, F.posexplode(file_lines()).alias("file_line", "text")
    )
    return lines.filter(F.col("text") != "").withColumn(
        "file_line", F.col("file_line") + 1
    )


def delimited_lines(files: DataFrame) -> DataFrame:
    """Return the lines after the header, each with its file's `layout` (field count and column indexes).

    Header formatting and order vary by sender, so names are matched ignoring case and non-letter characters.
    """
    header = F.substring_index("content", "\n", 1)
    with_headers = files.withColumn(
        "_names",
        F.split(ascii_lower(F.regexp_replace(header, "[^A-Za-z|]", "")), r"\|"),
    )
    indexes = {
        name: (F.array_position("_names", name.replace("_", "")) - 1).cast("int")
        for name in LINE_COLUMNS
    }
    lines = explode_lines(
        with_headers.withColumn(
            "layout", named_struct(width=F.size("_names"), **indexes)
        ),
        "layout",
    )
    return lines.filter(F.col("file_line") > 1)


def parse_delimited(lines: DataFrame) -> DataFrame:
    """Parse pipe-separated `delimited_lines` output into typed columns. Invalid lines get a `reason` and nulls."""
    layout = F.col("layout")
    fields = {
        name: F.nullif(F.trim(F.get("_fields", layout[name])), F.lit(""))
        for name in LINE_COLUMNS
    }
    format_checks = {
        "header lacks a column": any_of(layout[name] < 0 for name in LINE_COLUMNS),
        "field count differs from header": F.size("_fields") != layout["width"],
    }
    return _typed(
        lines.withColumn("_fields", F.split("text", r"\|")), fields, format_checks
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line into typed columns. Invalid lines get a `reason` and nulls."""
    schema = dict.fromkeys(
        ["journal_no", "line_no", "account", "posted_date", "amount"], "variant"
    )
    lines = with_json_object(lines, "_object", "text", schema)
    record = F.col("_object")
    line_no = json_integer(record["line_no"])
    # JSON -0 parses as 0, so detect it in the raw text: a line number must contain only digits.
    is_negative_zero = (line_no == 0) & F.get_json_object(
        replace_text("text", "-0", "-1"), "$.line_no"
    ).eqNullSafe("-1")
    fields = {
        "journal_no": F.nullif(json_string(record["journal_no"]), F.lit("")),
        "line_no": F.when(~is_negative_zero, line_no.cast("string")),
        "gl_string": json_string(
            F.try_variant_get(record["account"], "$.gl_string", "variant")
        ),
        "posted_date": json_string(record["posted_date"]),
        "amount": json_string(record["amount"]),
    }
    format_checks = {
        PARSER_LIMIT_MESSAGE: record.isNull() & may_exceed_parser_limits("text"),
        "not one JSON object": record.isNull(),
    }
    return _typed(lines, fields, format_checks)


def _typed(
    lines: DataFrame, fields: Mapping[str, Column], format_checks: Mapping[str, Column]
) -> DataFrame:
    patterns = {
        "line_no": INTEGER_PATTERN,
        "posted_date": DATE_PATTERN,
        "amount": AMOUNT_PATTERN,
    }
    typed = lines.withColumns(dict(fields)).withColumns(
        {
            name: strict_cast(name, pattern, LINE_COLUMNS[name])
            for name, pattern in patterns.items()
        }
    )
    null_checks = {
        f"bad or missing {name}": F.col(name).isNull()
        for name in ("journal_no", *patterns)
    }
    is_valid = F.col("reason").isNull()
    return typed.withColumn(
        "reason", first_matching_label({**format_checks, **null_checks})
    ).select(
        "arrival_id",
        "file_line",
        *(F.when(is_valid, F.col(name)).alias(name) for name in LINE_COLUMNS),
        F.when(~is_valid, F.col("text")).alias("text"),
        "reason",
    )
