"""Ingestion of the paginated payee API: idempotent landing, payee staging and call log checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure, make_table_load
from starwright.functions.columns import (
    any_of,
    first_matching_label,
    or_default,
    named_struct,
)
from starwright.functions.hashing import sha256
from starwright.functions.payloads import (
    PARSER_LIMIT_MESSAGE,
    json_type,
    may_exceed_parser_limits,
    with_json_object,
)
from starwright.functions.privacy import pseudonymize
from starwright.functions.times import seconds
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import (
    get_earliest_records,
    get_latest_records,
    with_canonical_id,
    deduplicate_by_id,
)
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.operators.ordered import with_window_measures, previous
from starwright.operators.sizing import ensure_parallelism
from starwright.operators.skew import salted_join
from starwright.plans.setup import DEMO_SALT, read_table, create_sandbox_warehouse
from starwright.sources.api import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    PERSONAL_FIELDS,
    REQUESTED_FIELDS,
    answer,
    explode_items,
    with_items,
)
from starwright.sources.schemas import API_RESPONSES
from starwright.sources.table import Table
from starwright.storage.loading import load_staging
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

PACKAGE = "pkg_payee_api"

CALL_ORDER = ["requested_datetime", "response_id"]

RAW_BODIES = Table("raw/api_bodies", response_id="bigint", body="string")
CALL_LOG = Table(
    "admin/api_call_log",
    response_id="bigint",
    request_id="string",
    response_hash="string",
    action="string",
    landed_as="bigint",
)
STG_PAYEE = Table(
    "staging/stg_payee",
    payee_no="string",
    response_id="bigint",
    **{f"{name}_token": "string" for name in PERSONAL_FIELDS},
    city="string",
    country="string",
)
UNREADABLE_RESPONSES = Table(
    "quarantine/unreadable_api_responses", response_id="bigint", reason="string"
)


def land_responses(transaction: Transaction, responses: DataFrame) -> ActionCounts:
    """Log each new call with its response hash and append previously unseen bodies to the raw layer."""
    call_log = transaction.read(CALL_LOG)
    hashed = responses.withColumns(
        {"response_hash": sha256("body"), "good": answer().isNotNull()}
    )
    calls = deduplicate_by_id(
        hashed.select("response_id", "request_id", "response_hash", "good"),
        "response_id",
    )
    calls = materialize(calls.join(call_log, "response_id", "left_anti"))
    is_successful = F.col("good")
    is_landed = F.col("action") == "landed"
    resolved = with_canonical_id(
        calls,
        "response_hash",
        ["response_id"],
        is_successful,
        call_log.filter(is_landed),
        "landed_as",
    )
    action = first_matching_label(
        {
            "failed": ~is_successful,
            "landed": F.col("landed_as") == F.col("response_id"),
        },
        otherwise="repeat",
    )
    transaction.append(CALL_LOG, resolved.withColumn("action", action))

    ids_to_land = transaction.written(CALL_LOG).filter(is_landed).select("response_id")
    bodies = deduplicate_by_id(RAW_BODIES.conform(responses), "response_id")
    return ActionCounts(
        inserted=transaction.append(RAW_BODIES, bodies.join(ids_to_land, "response_id"))
    )


def get_latest_payees(responses: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` from each payee's latest record, ranked by response ID and then by position on the page."""
    pages = with_items(
        ensure_parallelism(responses.select("response_id", "http_status", "body"))
    )
    return _deduplicate_payees(
        explode_items(pages).select("payee_no", "response_id", "place", *fields)
    )


def _deduplicate_payees(records: DataFrame) -> DataFrame:
    return get_latest_records(
        records.filter("payee_no IS NOT NULL"), ["payee_no"], ["response_id", "place"]
    ).drop("place")


def stage_payees(
    transaction: Transaction, responses: DataFrame, salt: str
) -> ActionCounts:
    """Upsert payees into staging with their PII tokenised, and quarantine unparseable responses.

    Each body is parsed once. Only tokenised records are stored, so neither plaintext PII nor the salt is written to disk.
    """
    sanitized_columns = {
        **{f"{name}_token": pseudonymize(name, salt) for name in PERSONAL_FIELDS},
        **{name: or_default(name, UNKNOWN_TEXT) for name in ("city", "country")},
    }
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK).select(
        "response_id", "http_status", "body"
    )
    failure_reason = first_matching_label(
        {PARSER_LIMIT_MESSAGE: may_exceed_parser_limits("body")},
        otherwise="no array of items",
    )
    pages = with_items(ensure_parallelism(ok_responses)).withColumn(
        "reason", F.when(F.col("items").isNull(), failure_reason)
    )
    records = materialize(
        explode_items(pages, "reason")
        .withColumns(sanitized_columns)
        .drop(*PERSONAL_FIELDS)
    )

    unreadable = UNREADABLE_RESPONSES.conform(records.filter("reason IS NOT NULL"))
    transaction.append(
        UNREADABLE_RESPONSES,
        unreadable.subtract(transaction.read(UNREADABLE_RESPONSES)),
    )
    return load_staging(
        transaction,
        STG_PAYEE,
        _deduplicate_payees(records),
        ["payee_no"],
        version="response_id",
    )


def payee_staging(salt: str) -> Procedure:
    """Build the procedure that stages landed payees, tokenising PII with `salt`."""
    return Procedure(
        "ingest.stage_payees",
        make_table_load(API_RESPONSES, partial(stage_payees, salt=salt)),
    )


LAND_RESPONSES = Procedure(
    "ingest.land_responses", make_table_load(API_RESPONSES, land_responses)
)


def api_response_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses and return the call log, with each call labelled landed, repeat or failed."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [API_RESPONSES])
    LAND_RESPONSES.run(warehouse, PACKAGE)
    return warehouse.read(CALL_LOG)


def api_payee_load(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Stage and return the latest record for each payee, with name, email and phone tokenised."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [API_RESPONSES])
    payee_staging(salt).run(warehouse, PACKAGE)
    return warehouse.read(STG_PAYEE)


def api_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress of each sync and the first missing page, from which it should resume."""
    responses = with_json_object(
        ensure_parallelism(read_table(spark, data_dir, API_RESPONSES)),
        "document",
        answer(),
        {},
    )
    is_successful = F.col("document").isNotNull().alias("good")
    calls = responses.select(
        *CALL_ORDER, "sync_id", "page_no", "total_pages", is_successful
    ).distinct()

    # The first missing page is either page 1 or directly follows a completed page, so no sort is needed.
    page = F.col("page_no").cast("bigint")
    is_requested = F.col("called")
    candidate_page = F.when(F.col("good") & (page > 0), page + 1).otherwise(1)
    candidates = (
        named_struct(page=page_no, called=F.lit(False))
        for page_no in (candidate_page, F.lit(1).cast("bigint"))
    )
    page_structs = (named_struct(page=page, called=F.lit(True)), *candidates)
    page_stats = (
        calls.select("*", F.inline(F.array(*page_structs)))
        .groupBy("sync_id", "page")
        .agg(
            F.bool_or(is_requested & F.col("good")).alias("done"),
            F.count_if(is_requested & ~F.col("good")).alias("failed_calls"),
            F.max("total_pages").alias("total_pages"),
            F.max("requested_datetime").alias("last_requested"),
        )
    )
    sync_stats = page_stats.groupBy("sync_id").agg(
        F.max("total_pages").alias("total_pages"),
        F.count_if("done").alias("pages_done"),
        F.sum("failed_calls").alias("failed_calls"),
        F.min(F.when(~F.col("done") & (F.col("page") > 0), F.col("page"))).alias(
            "first_gap"
        ),
        F.max("last_requested").alias("last_requested"),
    )
    is_complete = or_default(F.col("first_gap") > F.col("total_pages"), False)
    next_page = F.when(~is_complete, F.col("first_gap")).cast("int")
    resume_points = sync_stats.withColumns(
        {"next_page": next_page, "complete": is_complete}
    )
    return resume_points.select(
        "sync_id",
        "total_pages",
        "pages_done",
        "failed_calls",
        "next_page",
        "complete",
        "last_requested",
    )


def api_call_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that ignored a Retry-After header and retries whose body differs from the first successful response."""
    responses = read_table(spark, data_dir, API_RESPONSES)
    id_columns = [*CALL_ORDER, "sync_id", "request_id"]

    backoff = F.when(
        F.col("http_status") == HTTP_TOO_MANY_REQUESTS,
        seconds(F.col("retry_after_seconds")),
    )
    calls = responses.select(
        *id_columns, (F.col("requested_datetime") + backoff).alias("not_before")
    ).distinct()
    measures = {"other": previous(F.struct("response_id", "not_before"))}
    calls_with_previous = with_window_measures(
        calls, ["sync_id"], CALL_ORDER, measures, probe=responses
    )
    backoff_violations = calls_with_previous.filter(
        F.col("requested_datetime") < F.col("other.not_before")
    )

    ok_responses = responses.filter(
        answer().isNotNull() & F.col("request_id").isNotNull()
    )
    hashed = ok_responses.select(
        *id_columns, sha256("body").alias("response_hash")
    ).distinct()
    response_struct = F.struct("response_id", "response_hash").alias("other")
    first_responses = get_earliest_records(hashed, ["request_id"], CALL_ORDER).select(
        "request_id", response_struct
    )
    changed = salted_join(
        hashed, first_responses, ["request_id"], probe=ok_responses
    ).filter("response_hash != other.response_hash")

    def label_anomalies(df: DataFrame, anomaly: str) -> DataFrame:
        other_response_id = F.col("other.response_id").alias("other_response_id")
        return df.select(
            "response_id",
            F.lit(anomaly).alias("anomaly"),
            "sync_id",
            "request_id",
            other_response_id,
        )

    return label_anomalies(backoff_violations, "backoff_ignored").union(
        label_anomalies(changed, "answer_changed")
    )


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each observed payee field and JSON type, when it was seen and whether it matches the requested schema."""
    ok_responses = read_table(spark, data_dir, API_RESPONSES).filter(
        answer().isNotNull()
    )
    pages = with_items(
        deduplicate_by_id(
            ok_responses.select(*CALL_ORDER, "http_status", "body"), "response_id"
        )
    )
    field = F.explode(F.col("item").try_cast("map<string, variant>")).alias(
        "field", "value"
    )
    fields = pages.withColumn("item", F.explode("items")).select(
        "requested_datetime", field
    )
    field_stats = fields.groupBy(
        "field", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("item_count"),
        F.min("requested_datetime").alias("first_seen"),
        F.max("requested_datetime").alias("last_seen"),
    )
    is_expected = any_of(
        (F.col("field") == name) & F.col("json_type").isin(data_type, "null")
        for name, data_type in REQUESTED_FIELDS.items()
    )
    return field_stats.withColumn("expected", is_expected)
