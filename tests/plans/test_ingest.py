"""Tests for idempotent ingestion, quarantining of rejected data and PII masking. All test data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright.functions.payloads import GREATEST_DEPTH, PARSER_LIMIT_MESSAGE
from starwright.operators.actions import ActionCounts
from starwright.plans.ingest.api import (
    CALL_LOG,
    RAW_BODIES,
    STG_PAYEE,
    UNREADABLE_RESPONSES,
    land_responses,
    payee_staging,
    stage_payees,
)
from starwright.plans.ingest.extracts import (
    ADVANCE_WATERMARKS,
    EXTRACT_ACCOUNTS,
    EXTRACT_ENTRIES,
    WATERMARK_UPDATES,
    entry_masking,
    extract,
)
from starwright.plans.ingest.files import (
    DELIMITED,
    JSON_LINES,
    LARGE_FILE_BYTES,
    LAST_SWEEP,
    MANIFEST,
    RAW_FILES,
    REJECTED_FILES,
    RETENTION_LOG,
    SKIPPED_FILES,
    land_files,
    load_blobs,
    load_file_drops,
    sweep_raw_files,
)
from starwright.plans.ledger import DAY_END
from starwright.plans.setup import (
    DEMO_SALT,
    attach,
    quarantine_table_for,
    raw_table_for,
)
from starwright.sources.extract import Watermark
from starwright.sources.files import LINE_COLUMNS, read_file_arrivals
from starwright.sources.folders import DropFolder
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    API_RESPONSES,
    CHANGE_ID,
    CHANGE_TIME,
    ENTRY_FEED,
    FILE_ARRIVALS,
    REGISTRY,
)
from tests.support.awkward import digest
from tests.support.comparison import assert_query_result
from tests.support.faults import outage_when_publishing
from tests.support.frames import get_physical_plan, collect_sorted_tuples
from tests.support.session import settings
from tests.support.tables import write_input_tables


def publish(warehouse, job, *args):
    with warehouse.transaction() as transaction:
        return job(transaction, *args)


def test_extract_loads_rows_exactly_once_across_restarts(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    with outage_when_publishing(warehouse, REGISTRY):
        EXTRACT_ENTRIES.run(warehouse, "pkg")
    first_count, second_count = (
        EXTRACT_ENTRIES.run(warehouse, "pkg").counts.inserted for _ in range(2)
    )
    assert first_count > 0 == second_count
    assert_query_result(
        "incremental_extract", warehouse.read(raw_table_for(ENTRY_FEED)), sample_dir
    )


def test_unregistered_feed_is_fully_extracted_once(warehouse, awkward_dir):
    attach(warehouse, awkward_dir, [ACCOUNT_FEED])
    change_count = warehouse.read(ACCOUNT_FEED).distinct().count()
    assert [
        EXTRACT_ACCOUNTS.run(warehouse, "pkg").counts.inserted for _ in range(2)
    ] == [change_count, 0]


def test_lookback_extracts_late_rows_once_without_rewinding_watermark(spark, warehouse):
    def run_extract(*hours):
        rows = [
            {CHANGE_ID: hour, CHANGE_TIME: DAY_END + timedelta(hours=hour)}
            for hour in hours
        ]
        return publish(
            warehouse,
            extract,
            ENTRY_FEED,
            ENTRY_FEED.rows(spark, rows),
            timedelta(hours=3),
        ).inserted

    assert [run_extract(1, 9), run_extract(1, 5, 6, 9), run_extract(1, 5, 6, 9)] == [
        2,
        1,
        0,
    ]
    assert collect_sorted_tuples(
        warehouse.read(raw_table_for(ENTRY_FEED)), CHANGE_ID
    ) == [(1,), (6,), (9,)]
    assert collect_sorted_tuples(warehouse.read(REGISTRY), CHANGE_ID) == [(9,)]
    assert collect_sorted_tuples(
        warehouse.read(quarantine_table_for(ENTRY_FEED)), CHANGE_ID, "reason"
    ) == [(5, "behind the look-back")]


def test_watermark_predicate_is_pushed_down_to_scan(spark, sample_dir):
    pending_df = ENTRY_FEED.read(spark, sample_dir).filter(
        Watermark(datetime(2025, 6, 20), 5).pending()
    )
    assert "GreaterThanOrEqual(source_record_date" in get_physical_plan(pending_df)


def test_advancing_watermarks_clears_backlog_and_preserves_other_registry_columns(
    warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    original_config = collect_sorted_tuples(
        warehouse.read(REGISTRY).drop(CHANGE_TIME, CHANGE_ID)
    )
    for _ in range(2):
        ADVANCE_WATERMARKS.run(warehouse, "pkg")
    assert set(
        collect_sorted_tuples(warehouse.read(WATERMARK_UPDATES), "pending_rows")
    ) == {(0,)}
    assert (
        collect_sorted_tuples(warehouse.read(REGISTRY).drop(CHANGE_TIME, CHANGE_ID))
        == original_config
    )


def test_each_file_is_landed_or_quarantined_once(spark, warehouse, awkward_dir):
    arrivals = FILE_ARRIVALS.read(spark, awkward_dir)
    for batch_df in (
        arrivals.filter("arrived_datetime < '2025-06-01'"),
        arrivals,
        arrivals,
    ):
        publish(warehouse, land_files, batch_df)
    manifest = warehouse.read(MANIFEST)
    rejected_df = warehouse.read(REJECTED_FILES)
    assert_query_result("file_arrival_manifest", manifest, awkward_dir)
    assert collect_sorted_tuples(
        warehouse.read(RAW_FILES).union(rejected_df.drop("reason"))
    ) == collect_sorted_tuples(arrivals)
    manifest_rejects = manifest.filter("verdict != 'accepted'")
    assert collect_sorted_tuples(
        rejected_df, "arrival_id", "reason"
    ) == collect_sorted_tuples(manifest_rejects, "arrival_id", "verdict")


def test_drop_folder_loads_only_checksum_verified_files_once(warehouse, tmp_path):
    header = "Amount|Journal No|Line No|GL String|Posted Date\r\n"
    original_content = (
        header + "1.50|J1|1|10-20|2025-06-01\r\nmuch|J1|2|10-20|2025-06-01\r\n"
    )
    folder = tmp_path / "drops" / "north"
    folder.mkdir(parents=True)
    for name, content in {
        "sound": original_content,
        "copy": original_content,
        "altered": original_content.replace("1.50", "9.50"),
    }.items():
        (folder / f"{name}.txt").write_bytes(content.encode())
        (folder / f"{name}.txt.sha256").write_text(
            f"{digest(original_content)}  {name}.txt\n"
        )
    (folder / "unsigned.txt").write_text(header + "2|J2|1|10-20|2025-06-01")

    for _ in range(2):
        publish(warehouse, load_file_drops, str(tmp_path / "drops"))
    assert collect_sorted_tuples(warehouse.read(DELIMITED.staged), *LINE_COLUMNS) == [
        ("J1", 1, "100020", date(2025, 6, 1), Decimal("1.50"))
    ]
    assert collect_sorted_tuples(
        warehouse.read(DELIMITED.rejected), "file_line", "text", "reason"
    ) == [(3, "much|J1|2|10-20|2025-06-01", "bad or missing amount")]


@pytest.mark.parametrize("as_arrivals", [False, True])
def test_folder_with_large_json_file_is_fully_loaded(
    spark, warehouse, tmp_path, as_arrivals
):
    fields = {
        "journal_no": "J1",
        "posted_date": "2025-06-01",
        "amount": "1.00",
        "memo": "x" * 200,
    }
    lines = [
        json.dumps(fields | {"line_no": line_no})
        for line_no in range(LARGE_FILE_BYTES // 200)
    ]
    (tmp_path / "blobs").mkdir()
    (tmp_path / "blobs" / "large.jsonl").write_text("\n".join([*lines, "{cut"]))
    root = str(tmp_path / "blobs")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        publish(
            warehouse,
            load_blobs,
            (
                read_file_arrivals(DropFolder(spark, root), "blob")
                if as_arrivals
                else root
            ),
        )
    assert warehouse.read(JSON_LINES.staged).filter(
        "file_line = line_no + 1"
    ).count() == len(lines)
    assert collect_sorted_tuples(warehouse.read(JSON_LINES.rejected), "text") == [
        ("{cut",)
    ]


def test_retention_sweep_logs_expired_files_and_is_idempotent(
    spark, warehouse, sample_dir
):
    with warehouse.transaction() as transaction:
        transaction.point(RAW_FILES, [FILE_ARRIVALS.location(sample_dir)])
    publish(warehouse, sweep_raw_files, DAY_END)
    retention_actions = warehouse.read(LAST_SWEEP)
    assert collect_sorted_tuples(
        warehouse.read(RAW_FILES), "arrival_id"
    ) == collect_sorted_tuples(
        retention_actions.filter("action = 'keep'"), "arrival_id"
    )
    assert publish(warehouse, sweep_raw_files, DAY_END) == ActionCounts()
    assert set(collect_sorted_tuples(warehouse.read(LAST_SWEEP), "action")) == {
        ("keep",)
    }
    assert collect_sorted_tuples(
        warehouse.read(RETENTION_LOG)
    ) == collect_sorted_tuples(retention_actions.filter("action != 'keep'"))
    assert FILE_ARRIVALS.read(spark, sample_dir).count() == retention_actions.count()


def test_each_response_body_is_landed_once(spark, warehouse, awkward_dir):
    responses = API_RESPONSES.read(spark, awkward_dir)
    for batch_df in (responses.filter("response_id < 100"), responses, responses):
        publish(warehouse, land_responses, batch_df)
    assert_query_result("api_response_landing", warehouse.read(CALL_LOG), awkward_dir)
    bodies = responses.filter("http_status = 200").select("body").dropna().distinct()
    assert collect_sorted_tuples(
        warehouse.read(RAW_BODIES), "body"
    ) == collect_sorted_tuples(bodies)


def test_payee_staging_keeps_latest_record_across_out_of_order_batches(
    spark, warehouse, awkward_dir
):
    responses = API_RESPONSES.read(spark, awkward_dir)
    for batch_filter in ("response_id >= 250", "response_id < 250"):
        publish(warehouse, stage_payees, responses.filter(batch_filter), DEMO_SALT)
    assert_query_result("api_payee_load", warehouse.read(STG_PAYEE), awkward_dir)


def test_salt_and_raw_pii_are_not_persisted(spark, warehouse, tmp_path):
    payee = {
        "payee_no": "P1",
        "name": "Ann Example",
        "email": "ann@example.org",
        "phone": "+1 555 010 0000",
    }
    bodies = {1: json.dumps({"items": [payee]}), 2: json.dumps(payee)[:-1]}
    tables = {
        API_RESPONSES: [
            {"response_id": response_id, "http_status": 200, "body": body}
            for response_id, body in bodies.items()
        ],
        ENTRY_FEED: [
            {
                CHANGE_ID: 1,
                "entered_by": payee["email"],
                "memo": f"{payee['email']}, {payee['phone']}",
            }
        ],
    }
    attach(warehouse, write_input_tables(tmp_path / "data", tables))
    for procedure in (payee_staging, entry_masking):
        procedure("test-salt").run(warehouse, "pkg")

    stored_text = "".join(
        str(pq.read_table(file).to_pylist())
        for file in (tmp_path / "warehouse").rglob("*.parquet")
    )
    assert stored_text.count(digest("test-salt", payee["email"])) == 2
    assert not [
        secret
        for secret in ("test-salt", "Example", "example", payee["phone"])
        if secret in stored_text
    ]
    assert collect_sorted_tuples(warehouse.read(UNREADABLE_RESPONSES)) == [
        (2, "no array of items")
    ]


def test_loads_same_file_name_from_two_senders_and_reports_skipped_files(
    spark, warehouse, tmp_path
):
    root = tmp_path / "drop [zone]"
    paths = [
        "acme/2025-06-01/part-0.json",
        "acme/_undated/a+b %20.json",
        "globex/2025-06-01/part-0.json",
    ]
    for line_no, path in enumerate([*paths, "acme/_late.json"]):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        line = {
            "journal_no": "J",
            "line_no": line_no,
            "posted_date": "2025-06-01",
            "amount": "1",
        }
        (root / path).write_text(json.dumps(line))
    for _ in range(2):
        publish(warehouse, load_blobs, str(root))
    lines = warehouse.read(JSON_LINES.staged).join(
        read_file_arrivals(DropFolder(spark, str(root)), "blob"), "arrival_id"
    )
    assert collect_sorted_tuples(lines, "line_no", "sender", "file_name") == [
        (n, *path.split("/", 1)) for n, path in enumerate(paths)
    ]
    assert collect_sorted_tuples(warehouse.read(SKIPPED_FILES)) == [
        (f"file:{root}/acme/_late.json",)
    ]


def test_ignored_json_fields_within_depth_limit_do_not_drop_payees_in_strict_session(
    spark, warehouse, tmp_path
):
    def build_nested_array(depth):
        return "[" * depth + "]" * depth

    extra_values = [
        '1, "x": 2',
        f'"{"a" * 21_000_000}"',
        "9" * 1100,
        build_nested_array(1100),
        build_nested_array(GREATEST_DEPTH),
    ]
    bodies = [
        f'{{"items": [{{"payee_no": "{payee_no}", "x": {value}}}]}}'
        for payee_no, value in enumerate(extra_values)
    ]
    pages = [
        {"response_id": response_id, "http_status": 200, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        publish(
            warehouse,
            stage_payees,
            API_RESPONSES.read(
                spark, write_input_tables(tmp_path, {API_RESPONSES: pages})
            ),
            "salt",
        )
    assert collect_sorted_tuples(warehouse.read(STG_PAYEE), "payee_no") == list(
        zip("0123")
    )
    assert collect_sorted_tuples(warehouse.read(UNREADABLE_RESPONSES)) == [
        (4, PARSER_LIMIT_MESSAGE)
    ]


def test_loads_all_payees_from_140_mb_page(spark, warehouse):
    def build_payee_json(payee_no):
        return F.format_string(
            f'{{"payee_no": "%d", "note": "{"x" * 1000}"}}', payee_no
        )

    items = F.array_join(
        F.transform(F.sequence("id", F.lit(139_999)), build_payee_json), ","
    )
    body = F.concat(F.lit('{"items": ['), items, F.lit("]}"))
    page = spark.range(1).withColumns(
        {"response_id": F.col("id"), "http_status": F.lit(200), "body": body}
    )
    assert publish(warehouse, stage_payees, page, "salt") == ActionCounts(
        inserted=140_000
    )
