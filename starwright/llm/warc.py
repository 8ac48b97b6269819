"""Write WARC archives and read them in parallel by byte range.

Tasks open files through `pyarrow.fs`, so the archives must be on a file system that Arrow supports and all
executors can access, such as HDFS, S3 or a network mount.
"""

from __future__ import annotations

import base64
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.functions.columns import ColumnOrName, as_column, or_default
from starwright.llm.columns import encode_utf8
from starwright.llm.tasks import SLICE_LENGTH, prepare_workers
from starwright.llm.warc_records import (
    CorruptArchiveError,
    Record,
    pack_record,
    read_records_in_range,
    split_message,
)
from starwright.operators.sizing import ensure_scan_parallelism, max_partition_bytes
from starwright.operators.skew import salted_join
from starwright.storage.filesystem import Location
from starwright.storage.scratch import materialize

# The standard WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    key: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
    payload: ColumnOrName = "html",
    min_revisit_bytes: int = 1000,
    crawl_time: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one record per row to `.warc.gz` files in a new `folder`, using gzip compression `level`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest key is written as a
    `response`, and the others as `revisit` records that refer to it and omit the payload. Use `key_from_record_id`
    to recover a record's key. Each task writes a temporary file and renames it on completion, so retries do not
    duplicate records. A `_SUCCESS` marker is written once all files are complete.

    Null payloads are written as empty, null URLs are omitted, and null keys sort lowest. Rows that tie for the
    highest key, such as duplicate rows, are all responses. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    if (location := Location(spark, folder)).exists():
        raise FileExistsError(folder)
    df = pages.select(
        as_column(key).alias("key"),
        as_column(url).alias("url"),
        encode_utf8(payload).alias("payload"),
    )
    digests = materialize(
        _with_digest_and_id(df)
        .where(F.length("payload") >= min_revisit_bytes)
        .drop("payload")
    )
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("key", "id", "url")).alias("first"), F.count("*").alias("n")
    )
    # Join back only the duplicated digests, so pages are not shuffled unless there are many of them.
    duplicates = materialize(groups.where("n > 1").drop("n"))
    joined = salted_join(
        _with_digest_and_id(ensure_scan_parallelism(df)), duplicates, ["digest"], "left"
    )
    original = F.when(
        F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first.key")),
        F.col("first"),
    )
    records = joined.select(
        "id",
        F.make_valid_utf8("url").alias("url"),
        "digest",
        F.length("payload").alias("length"),
        F.when(original.isNull(), F.col("payload")).alias("payload"),
        original["id"].alias("original_id"),
        F.make_valid_utf8(original["url"]).alias("original_url"),
    )
    date = f"{(crawl_time or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_file,
        folder=quote(location.absolute(), safe="/:@"),
        date=date,
        level=level,
    )
    prepare_workers(spark)
    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    Location(spark, f"{folder}/_SUCCESS").write_new("")


def read_warc(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `path` into a DataFrame with `RECORD_SCHEMA`.

    Files are split into ranges of `range_bytes`, which defaults to the session's maximum partition size. Each task
    scans its range for the gzip magic bytes, decodes candidates until it finds a valid record, and returns the
    records that start in the range. `payload` is the raw content after the HTTP header and is empty for a revisit.
    `payload_digest` is the declared SHA-1 in hex. Missing fields are null and empty files yield no records. A
    corrupt file fails the job with an error that includes the file name and offset.
    """
    range_bytes = range_bytes or max_partition_bytes(spark)
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")
    )
    files = listing.where("length > 0")
    ranges = files.select("path", F.explode(start_offsets).alias("start"))
    total_bytes, num_ranges = files.agg(
        F.sum("length"), F.sum(F.size(start_offsets))
    ).first()
    num_tasks = min(
        num_ranges or 1,
        max(
            math.ceil((total_bytes or 0) / max_partition_bytes(spark)),
            2 * spark.sparkContext.defaultParallelism,
        ),
    )
    prepare_workers(spark)
    return ranges.repartition(num_tasks).mapInArrow(
        partial(_read_ranges, length=range_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def key_from_record_id(record_id: ColumnOrName) -> Column:
    """Extract the row key, as a string, from a record ID generated by `write_warc`. Other IDs yield null."""
    return F.url_decode(
        F.nullif(F.regexp_extract(record_id, "^urn:page:([^:]*):", 1), F.lit(""))
    )


def _with_digest_and_id(df: DataFrame) -> DataFrame:
    encoded_key = F.url_encode(or_default(F.col("key").cast("string"), ""))
    record_id = F.concat_ws(
        ":", F.lit("urn:page"), encoded_key, F.md5(F.concat_ws(" ", "digest", "url"))
    )
    return df.withColumn("digest", F.sha1("payload")).withColumn("id", record_id)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_LENGTH
    ) as file:
        for row in chain([first_row], rows):
            file.write(
                pack_record(
                    _fields(row, date),
                    HTTP_HEADER % row["length"] + (row["payload"] or b""),
                    level,
                )
            )
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _fields(row: dict, date: str) -> dict[str, str | None]:
    original_id = row["original_id"]
    return {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Profile": original_id and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "WARC-Refers-To-Target-URI": row["original_url"],
        "Content-Type": "application/http; msgtype=response",
    }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for file_range in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_range(file_range["path"], file_range["start"], length):
            rows.append(_record_to_row(file_range["path"], record))
            if (
                batch_bytes := batch_bytes
                + len(record.block)
                + record.end
                - record.offset
            ) >= SLICE_LENGTH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range(uri: str, start: int, length: int) -> Iterator[Record]:
    fs, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    with fs.open_input_file(path) as file:
        try:
            yield from read_records_in_range(file, start, start + length)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _record_to_row(uri: str, record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = split_message(record.block) if is_http else (None, record.block)
    record_id, refers_to = (
        fields.get(name, "").strip("<>") or None
        for name in ("warc-record-id", "warc-refers-to")
    )
    return {
        "file": uri,
        "offset": record.offset,
        "record_type": fields["warc-type"],
        "record_id": record_id,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": refers_to,
        "payload_digest": _hex_digest(fields.get("warc-payload-digest", "")),
        "http_headers": headers,
        "payload": payload,
    }


def _hex_digest(labelled_digest: str) -> str | None:
    match = re.fullmatch(
        "sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", labelled_digest.lower()
    )
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())
