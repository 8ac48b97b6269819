"""Incremental nightly loads lose no records, ignore stale changes, and rewrite only changed partitions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT
from starwright.operators.constraints import find_orphans, repeated_keys
from starwright.operators.specs import END, START, UPDATED
from starwright.plans.ingest.api import STG_PAYEE
from starwright.plans.ingest.files import DELIMITED, JSON_LINES
from starwright.plans.ledger import (
    DAY_END,
    DIM_ACCOUNT,
    FACT_ENTRY,
    LAST_WEEK,
    LINE_KEY,
    LOAD_TIME,
    get_latest_lines,
)
from starwright.plans.loads.accounts import LOAD_ACCOUNTS, MERGE_STAGING
from starwright.plans.loads.catch_up import catch_up
from starwright.plans.loads.channels import ALL_LINES, PAYEES, load_all_channels
from starwright.plans.loads.entries import LOAD_ENTRIES
from starwright.plans.loads.nightly import (
    CHANGE_OUTCOMES,
    replay_nightly_loads,
    run_night,
)
from starwright.plans.loads.refresh import refresh
from starwright.plans.loads.schedule import LEDGER_LOADS
from starwright.plans.marts.ledger import LEDGER_MONTHLY, aggregate_ledger_monthly
from starwright.plans.setup import attach, quarantine_table_for, raw_table_for
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    CHANGE_ID,
    CHANGE_TIME,
    ENTRY_FEED,
    LANDED,
    STG_ACCOUNT,
)
from tests.support.comparison import assert_query_result
from tests.support.faults import outage_when_publishing
from tests.support.frames import collect_dicts, collect_sorted_tuples
from tests.support.tables import write_input_tables


def line(change_id, line_no, month):
    values = {
        "journal_no": "J",
        "line_no": line_no,
        "posted_datetime": datetime(2025, month, 5),
        "amount": change_id,
    }
    return values | {CHANGE_ID: change_id, CHANGE_TIME: DAY_END}


def account(change_id, **overrides):
    return {
        CHANGE_ID: change_id,
        CHANGE_TIME: DAY_END,
        "gl_string": "a",
        "account_name": f"name {change_id}",
    } | overrides


def load_one_by_one(warehouse, night):
    for procedure in (MERGE_STAGING, LOAD_ACCOUNTS, LOAD_ENTRIES):
        procedure.run(warehouse, "pkg")


@pytest.mark.parametrize("job", [load_one_by_one, refresh, run_night])
def test_ignores_stale_changes_and_preserves_unchanged_partitions(
    warehouse, tmp_path, job
):
    nightly_inputs = {
        "first": {
            ACCOUNT_FEED: [account(9)],
            ENTRY_FEED: [line(9, 1, 1), line(10, 2, 2), line(11, 3, 3)],
        },
        "second": {
            ACCOUNT_FEED: [account(5)],
            ENTRY_FEED: [line(5, 1, 1), line(12, 2, 4)],
        },
    }
    for night, tables in nightly_inputs.items():
        attach(warehouse, write_input_tables(tmp_path / night, tables))
        before = warehouse.snapshot()
        job(warehouse, night)
    after = warehouse.snapshot()
    assert collect_sorted_tuples(after.read(FACT_ENTRY), "line_no", "amount") == [
        (1, 9),
        (2, 12),
        (3, 11),
    ]
    assert [
        after.folders(table) == before.folders(table)
        for table in (STG_ACCOUNT, DIM_ACCOUNT)
    ] == [True, True]
    unchanged_by_month = {
        folder[-5:-3]: folder in before.folders(FACT_ENTRY)
        for folder in after.folders(FACT_ENTRY)
    }
    assert unchanged_by_month == {"01": True, "03": True, "04": False}
    if job is not load_one_by_one:
        recomputed_df = aggregate_ledger_monthly(
            after.read(FACT_ENTRY), after.read(DIM_ACCOUNT)
        )
        assert collect_sorted_tuples(
            after.read(LEDGER_MONTHLY)
        ) == collect_sorted_tuples(recomputed_df)
        assert (
            collect_sorted_tuples(AUDIT.read(after), "etl_audit_id", "insert_count")[
                -1
            ][1]
            == 1
        )


def test_rerun_does_not_rewrite_data_files(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    versions = []
    for _ in range(2):
        load_one_by_one(warehouse, "night")
        versions.append(
            {
                path: metadata
                for path, metadata in warehouse.snapshot().tables.items()
                if "audit" not in path
            }
        )
    assert versions[0] == versions[1]


def test_nightly_loads_resume_reconcile_changes_and_assign_point_in_time_keys(
    warehouse, awkward_dir
):
    cutoffs = [DAY_END - timedelta(days=days) for days in (2, 1, 0)]
    attach(warehouse, awkward_dir)
    with outage_when_publishing(warehouse, FACT_ENTRY):
        replay_nightly_loads(warehouse, cutoffs)
    replay_nightly_loads(warehouse, cutoffs)
    assert run_night(warehouse, "2025-06-29") == []
    assert_query_result(
        "nightly_delivery_cycle", warehouse.read(FACT_ENTRY), awkward_dir
    )

    outcome_totals_df = (
        warehouse.read(CHANGE_OUTCOMES)
        .groupBy("feed")
        .agg(F.sum(F.expr("applied + superseded + quarantined")))
    )
    expected_counts = [
        (feed.name, warehouse.read(feed).distinct().count())
        for feed in (ACCOUNT_FEED, ENTRY_FEED)
    ]
    assert collect_sorted_tuples(outcome_totals_df) == expected_counts
    versions = collect_dicts(warehouse.read(DIM_ACCOUNT))
    assert (
        written_rows := [
            row
            for row in collect_dicts(warehouse.read(FACT_ENTRY))
            if row[UPDATED] == LOAD_TIME
        ]
    )
    for row in written_rows:
        history = (
            version for version in versions if version["gl_string"] == row["gl_string"]
        )
        valid_keys = (
            version["account_key"]
            for version in history
            if version[START] <= row["posted_datetime"] < version[END]
        )
        assert row["account_key"] == max(valid_keys, default=-1)


def test_registered_extract_loads_late_arriving_rows(
    spark, warehouse, sample_dir, tmp_path
):
    feed_df = ENTRY_FEED.read(spark, sample_dir)
    for is_second_batch in (False, True):
        rows = [
            row
            for row in collect_dicts(feed_df)
            if (row[LANDED] >= LAST_WEEK) == is_second_batch
        ]
        attach(
            warehouse,
            write_input_tables(tmp_path / str(is_second_batch), {ENTRY_FEED: rows}),
        )
        with warehouse.transaction() as transaction:
            LEDGER_LOADS[f"dbo.usp_merge_{ENTRY_FEED.name}"](transaction, LOAD_TIME)
    assert collect_sorted_tuples(
        warehouse.read(raw_table_for(ENTRY_FEED))
    ) == collect_sorted_tuples(feed_df.distinct())


def test_natural_key_named_unknown_does_not_overwrite_unknown_member(
    warehouse, tmp_path
):
    lines = [line(1, 1, 1) | {"gl_string": "unknown"}, line(2, 2, 1)]
    accounts = [account(1, gl_string="unknown", account_type="Asset")]
    attach(
        warehouse,
        write_input_tables(tmp_path, {ACCOUNT_FEED: accounts, ENTRY_FEED: lines}),
    )
    refresh(warehouse, "first")
    assert collect_sorted_tuples(
        warehouse.read(LEDGER_MONTHLY), "account_type", "net"
    ) == [("Asset", 1), ("unknown", 2)]
    assert collect_sorted_tuples(
        warehouse.read(DIM_ACCOUNT), "account_key", "account_name", "is_current"
    )[0] == (-1, "unknown", True)


def test_catch_up_loads_only_complete_days_and_quarantines_late_arrivals(
    warehouse, tmp_path
):
    def land_and_catch_up(hour, today):
        row = account(
            hour, gl_string=str(hour), landed_datetime=datetime(2025, 6, 1, hour)
        )
        attach(warehouse, write_input_tables(tmp_path, {ACCOUNT_FEED: [row]}))
        return catch_up(warehouse, today=date(2025, 6, today))

    assert [
        land_and_catch_up(9, today=1),
        land_and_catch_up(18, today=2),
        land_and_catch_up(12, today=3),
    ] == [[], [date(2025, 6, 1)], []]
    assert collect_sorted_tuples(warehouse.read(DIM_ACCOUNT), "gl_string") == [
        ("18",),
        ("9",),
        ("unknown",),
    ]
    assert collect_sorted_tuples(
        warehouse.read(quarantine_table_for(ACCOUNT_FEED)), CHANGE_ID
    ) == [(12,)]


def test_all_channels_load_into_one_star_schema_with_row_lineage(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    load_all_channels(warehouse, "test-salt")
    fact_df = warehouse.read(ALL_LINES.table)
    payees_df = warehouse.read(PAYEES.table)
    extracted_df = get_latest_lines(warehouse.read(ENTRY_FEED))
    actual_rows = collect_sorted_tuples(
        fact_df.filter("channel = 'database'"), *LINE_KEY, "amount", "arrival_id"
    )
    assert actual_rows == collect_sorted_tuples(
        extracted_df, *LINE_KEY, "amount", CHANGE_ID
    )
    for channel, file_format in (("sftp", DELIMITED), ("blob", JSON_LINES)):
        channel_df = fact_df.filter(F.col("channel") == channel)
        staged_df = warehouse.read(file_format.staged)
        assert collect_sorted_tuples(channel_df, *LINE_KEY) == collect_sorted_tuples(
            staged_df.select(*LINE_KEY).distinct()
        )
        assert find_orphans(
            channel_df, staged_df, ["arrival_id", "file_line", *LINE_KEY, "amount"]
        ).isEmpty()
    assert repeated_keys(fact_df, [ALL_LINES.key]).isEmpty()
    assert find_orphans(
        fact_df, AUDIT.read(warehouse.snapshot()), ["execution_guid"]
    ).isEmpty()
    expected_count = fact_df.join(warehouse.read(STG_PAYEE), "payee_no").count()
    assert (
        fact_df.join(payees_df, [PAYEES.key, "payee_no"]).count() == expected_count > 0
    )

    before = warehouse.snapshot()
    load_all_channels(warehouse, "test-salt")
    assert warehouse.snapshot().folders(ALL_LINES.table) == before.folders(
        ALL_LINES.table
    )
