"""Streaming ingestion of files and API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import first_matching_label
from starwright.functions.hashing import sha256
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import deduplicate_by_id
from starwright.plans.ingest.files import checksum_failure_conditions
from starwright.sources.api import with_items
from starwright.sources.files import ARRIVAL_ORDER, with_checksum
from starwright.sources.schemas import API_RESPONSES, FILE_ARRIVALS
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction
from starwright.streaming.merging import merge_aggregates
from starwright.streaming.runner import StreamJob

SYNCS_PER_PARTITION = 100_000

RAW_CONTENTS = Table("raw/file_contents", sha256="string", content="string")
UNVERIFIED_FILES = FILE_ARRIVALS.at("quarantine/unverified_files", reason="string")
CONTENT_LOG = KeyedTable(
    Table(
        "staging/file_content_log",
        sha256="string",
        bytes="bigint",
        first="struct<arrived_datetime: timestamp_ntz, arrival_id: bigint>",
        arrivals="bigint",
        last_arrived="timestamp_ntz",
    ),
    ["sha256"],
)

SEEN_RESPONSES = Table("admin/api_responses_seen", response_id="bigint")
PAGES = KeyedTable(
    Table(
        "raw/api_pages",
        sync_id="bigint",
        page_no="int",
        calls="bigint",
        good_calls="bigint",
        answer="struct<response_id: bigint, request_id: string, response_hash: string, item_count: int, body: string>",
    ).partitioned(f"sync_id div {SYNCS_PER_PARTITION}"),
    ["sync_id", "page_no"],
)


def _ingest_files(transaction: Transaction, arrivals: DataFrame) -> ActionCounts:
    """Hash each file once, then use only the metadata columns to decide which files to ingest or quarantine."""
    checksums = materialize(with_checksum(arrivals).drop("content"))
    rejected = checksums.filter("NOT verified").select(
        "arrival_id",
        first_matching_label(checksum_failure_conditions()).alias("reason"),
    )
    transaction.append(UNVERIFIED_FILES, arrivals.join(rejected, "arrival_id"))

    verified = checksums.filter("verified")
    existing = CONTENT_LOG.read(transaction, verified.select("sha256"))
    first_arrivals = verified.groupBy("sha256").agg(
        F.min("arrival_id").alias("arrival_id")
    )
    transaction.append(
        RAW_CONTENTS,
        arrivals.join(
            first_arrivals.join(existing, "sha256", "left_anti"), "arrival_id"
        ),
    )

    log_columns = {
        "first": F.struct(*ARRIVAL_ORDER),
        "arrivals": F.lit(1),
        "last_arrived": F.col("arrived_datetime"),
    }
    return merge_aggregates(
        transaction,
        CONTENT_LOG,
        verified.withColumns(log_columns),
        bytes=F.max("bytes"),
        first=F.min("first"),
        arrivals=F.sum("arrivals"),
        last_arrived=F.max("last_arrived"),
    )


def _land_pages(transaction: Transaction, responses: DataFrame) -> ActionCounts:
    response_ids = responses.select("response_id").distinct()
    seen_ids = transaction.read(SEEN_RESPONSES).join(
        response_ids, "response_id", "left_semi"
    )
    transaction.append(
        SEEN_RESPONSES, response_ids.join(seen_ids, "response_id", "left_anti")
    )
    new_responses = with_items(
        deduplicate_by_id(responses, "response_id").join(
            seen_ids, "response_id", "left_anti"
        )
    )
    is_valid = F.col("items").isNotNull()
    response = F.struct(
        "response_id", "request_id", sha256("body"), F.size("items"), "body"
    )
    calls = new_responses.withColumns(
        {
            "calls": F.lit(1),
            "good_calls": is_valid,
            "answer": F.when(is_valid, response),
        }
    )
    sums = {name: F.sum(name) for name in ("calls", "good_calls")}
    return merge_aggregates(transaction, PAGES, calls, **sums, answer=F.max("answer"))


INGEST_FILES = StreamJob("file_intake", [FILE_ARRIVALS], _ingest_files)
LAND_PAGES = StreamJob(
    "api_pages", [API_RESPONSES], _land_pages, memory=[SEEN_RESPONSES]
)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per verified content hash in the drop zone, with its first arrival and replay count."""
    content_log = CONTENT_LOG.read(INGEST_FILES.trial(spark, data_dir))
    return content_log.selectExpr(
        "sha256",
        "bytes",
        "first.arrival_id AS first_arrival_id",
        "arrivals - 1 AS replays",
        "last_arrived",
    )


def stream_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested API page with its latest valid response across retries and restarts."""
    return (
        PAGES.read(LAND_PAGES.trial(spark, data_dir))
        .select("*", "answer.*")
        .drop("answer", "body")
    )
