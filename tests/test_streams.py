"""Verify that streaming matches batch results regardless of batch boundaries, arrival order, duplicates or restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starwright.catalog import all_queries
from starwright.control.audit import AUDIT
from starwright.plans.ledger import DAY_END, ENTRIES, LOAD_TIME
from starwright.plans.setup import quarantine_table_for
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED, ERROR_LOG
from starwright.streaming.alerts import ALERT_ON_BURSTS, BURSTS
from starwright.streaming.entries import LIVE_FACT, LOAD_FACT
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

STREAM_QUERIES = [name for name in all_queries() if name.startswith("stream_")]
BATCHES = 3


@pytest.fixture(scope="module")
def dealt_dir(tmp_path_factory):
    """Write edge-case tables with their rows distributed round-robin across several files."""
    data_dir = tmp_path_factory.mktemp("dealt")
    tables = generate_edge_case_tables(seed=3)
    for offset in range(BATCHES):
        write_input_tables(
            data_dir, {table: rows[offset::BATCHES] for table, rows in tables.items()}
        )
    return str(data_dir)


def run_with_crashes(job, warehouse, data_dir):
    """Run the job with one file per micro-batch, injecting failures just before and after the second batch commits."""
    job = replace(job, compact_after=1)
    original_publish = warehouse.publish
    bookmark = f"last batch of {job.name}"

    def run_to_completion():
        streams = (
            table.stream(warehouse.spark, data_dir, files_per_batch=1)
            for table in job.sources
        )
        job.start(warehouse, *streams).awaitTermination()

    def publish_with_failure(transaction, fail_after_commit):
        is_second_batch = (
            transaction.bookmarks.get(bookmark)
            == 1
            != warehouse.snapshot().bookmarks.get(bookmark)
        )
        if fail_after_commit or not is_second_batch:
            original_publish(transaction)
        if is_second_batch:
            raise OSError("power cut")

    for fail_after_commit in (False, True):
        mock_commit = partial(publish_with_failure, fail_after_commit=fail_after_commit)
        with patch.object(warehouse, "publish", mock_commit), pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            run_to_completion()
    run_to_completion()
    assert warehouse.snapshot().bookmarks[bookmark] == BATCHES - 1
    assert warehouse.read(ERROR_LOG).count() == 2
    assert (
        AUDIT.read(warehouse.snapshot()).filter("end_time IS NOT NULL").count()
        == BATCHES
    )
    assert all(len(warehouse.snapshot().folders(table)) == 1 for table in job.memory)


def test_fact_upsert_preserves_surrogate_keys_and_audits_each_batch(
    warehouse, tmp_path
):
    def make_change(change_id, line_no, amount):
        record = {
            "journal_no": "J",
            "line_no": line_no,
            "posted_datetime": LOAD_TIME,
            "amount": amount,
        }
        return record | {CHANGE_ID: change_id}

    def load(*changes):
        LOAD_FACT.run(warehouse, write_input_tables(tmp_path, {ENTRY_FEED: changes}))
        return collect_sorted_tuples(
            LIVE_FACT.read(warehouse.snapshot()), "line_no", ENTRIES.key, "amount"
        )

    (_, key1, _), (_, key2, _) = load(make_change(5, 1, 10), make_change(6, 2, 20))
    *existing_rows, (_, key3, _) = load(
        make_change(4, 1, 11),
        make_change(7, 2, 22),
        make_change(8, 3, 30),
        make_change(9, 3, None),
    )
    assert existing_rows == [(1, key1, 10), (2, key2, 22)]
    assert 0 < min(key1, key2) < max(key1, key2) < key3
    counts = collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()), "etl_audit_id", "insert_count", "update_count"
    )
    assert counts == [(1, 2, None), (2, 1, 1)]
    assert collect_sorted_tuples(
        warehouse.read(quarantine_table_for(ENTRY_FEED)), CHANGE_ID, "reason"
    ) == [(9, "missing amount")]


def test_late_arriving_error_merges_adjacent_bursts(warehouse, tmp_path):
    def load_and_get_bursts(*minute_offsets):
        errors = [
            {"logged_datetime": DAY_END + timedelta(minutes=offset)}
            for offset in minute_offsets
        ]
        ALERT_ON_BURSTS.run(
            warehouse, write_input_tables(tmp_path, {ERROR_LOG: errors})
        )
        bursts = collect_sorted_tuples(
            BURSTS.read(warehouse.snapshot()), "first_logged", "errors"
        )
        return [
            ((first_logged - DAY_END).seconds // 60, error_count)
            for first_logged, error_count in bursts
        ]

    assert load_and_get_bursts(0, 10, 20, 30, 50, 51, 52, 100, 110) == [(0, 4), (50, 3)]
    assert load_and_get_bursts(120) == [(0, 4), (50, 3), (100, 3)]
    assert load_and_get_bursts(40) == [(0, 8), (100, 3)]
