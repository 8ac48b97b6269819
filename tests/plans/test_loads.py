"""Tests for the quarantine, restart and resume behavior of ledger loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from starwright.control.audit import AUDIT
from starwright.control.registry import LOAD_ID, get_active_loads, register_loads
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import repeated_keys
from starwright.operators.keys import get_max_key
from starwright.operators.specs import CURRENT, END, START
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    LOAD_TIME,
    REQUIRED_LINE_COLUMNS,
)
from starwright.plans.loads.accounts import read_account_versions
from starwright.plans.loads.catch_up import APPLIED_DAYS, catch_up
from starwright.plans.loads.entries import LOAD_ENTRIES
from starwright.plans.loads.refresh import refresh
from starwright.plans.loads.schedule import (
    BLOCKED,
    FAILED,
    LEDGER_LOADS,
    NOT_INSTALLED,
    PAYEE_LOAD,
    SKIPPED,
    SUCCEEDED,
    registry_add_load,
    run_active_loads,
)
from starwright.plans.marts.ledger import LEDGER_MONTHLY
from starwright.plans.monitoring.service_levels import load_freshness
from starwright.plans.setup import attach, quarantine_table_for, raw_table_for
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    CHANGE_ID,
    ENTRY_FEED,
    REGISTRY,
    STG_ACCOUNT,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_query_result
from tests.support.faults import outage_when_publishing
from tests.support.frames import collect_dicts, collect_sorted_tuples
from tests.support.tables import write_input_tables


def test_fact_load_preserves_keys_and_quarantines_invalid_rows_once(
    spark, warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    before = collect_sorted_tuples(warehouse.read(FACT_ENTRY), ENTRIES.key, *LINE_KEY)
    first_run, second_run = (
        LOAD_ENTRIES.run(warehouse, "pkg", at=LOAD_TIME) for _ in range(2)
    )
    after = collect_sorted_tuples(warehouse.read(FACT_ENTRY), ENTRIES.key, *LINE_KEY)

    assert after[: len(before)] == before
    assert (
        len({key for key, *_ in after})
        == len(after)
        == len(before) + first_run.counts.inserted
    )
    assert second_run.counts == ActionCounts()
    feed_rows = collect_dicts(warehouse.read(ENTRY_FEED))
    invalid_ids = {
        row[CHANGE_ID]
        for row in feed_rows
        if any(row[column] is None for column in REQUIRED_LINE_COLUMNS)
    }
    assert collect_sorted_tuples(
        warehouse.read(quarantine_table_for(ENTRY_FEED)), CHANGE_ID
    ) == sorted(zip(invalid_ids))


def test_pii_is_redacted_from_quarantined_rows(warehouse, tmp_path):
    # The user name, email address and phone number are fictitious.
    line = {
        CHANGE_ID: 1,
        "journal_no": "J1",
        "entered_by": "kim",
        "memo": "ask jo@b.example or +1 555 010 0199",
    }
    attach(warehouse, write_input_tables(tmp_path, {ENTRY_FEED: [line]}))
    LOAD_ENTRIES.run(warehouse, "pkg", at=LOAD_TIME)
    quarantined_rows = collect_sorted_tuples(
        warehouse.read(quarantine_table_for(ENTRY_FEED)),
        "journal_no",
        "entered_by",
        "memo",
    )
    assert quarantined_rows == [("J1", None, "ask [email] or [phone]")]


def test_catch_up_resumes_after_outage(warehouse, awkward_dir):
    attach(warehouse, awkward_dir)
    with outage_when_publishing(warehouse, DIM_ACCOUNT, after=1):
        catch_up(warehouse, days_at_once=9)
    applied_days = [
        day
        for (day,) in collect_sorted_tuples(warehouse.read(APPLIED_DAYS), "landed_date")
    ]
    assert len(applied_days) == 9
    assert min(catch_up(warehouse)) > max(applied_days)
    assert catch_up(warehouse) == []

    versions = read_account_versions(warehouse)
    assert repeated_keys(versions, [ACCOUNTS.key]).isEmpty()
    assert_query_result(
        "dim_account_catch_up",
        versions.select(*ACCOUNTS.attributes, START, END, CURRENT),
        awkward_dir,
    )


def test_refresh_resumes_at_first_incomplete_step_and_loads_later_batches(
    warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=4)
    lines = tables[ENTRY_FEED]
    first_batch = {
        STG_ACCOUNT: tables[STG_ACCOUNT],
        ACCOUNT_FEED: tables[ACCOUNT_FEED],
        ENTRY_FEED: lines[:150],
    }
    attach(warehouse, write_input_tables(tmp_path / "first", first_batch))
    with outage_when_publishing(warehouse, FACT_ENTRY):
        refresh(warehouse, "first")
    assert refresh(warehouse, "first") == ["refresh.fact", "refresh.serving"]
    assert refresh(warehouse, "first") == []

    attach(
        warehouse,
        write_input_tables(
            tmp_path / "second", {ACCOUNT_FEED: [], ENTRY_FEED: lines[150:]}
        ),
    )
    refresh(warehouse, "second")
    assert warehouse.read(raw_table_for(ENTRY_FEED)).count() == len(lines)
    mart = (
        warehouse.read(LEDGER_MONTHLY)
        .drop("journal_count", "debit", "credit")
        .withColumnRenamed("net", "amount")
    )
    assert_query_result(
        "warehouse_refresh", mart, write_input_tables(tmp_path / "all", tables)
    )


def test_load_cycle_skips_loads_downstream_of_failure_and_resumes(warehouse):
    dependencies = {
        "a": [],
        "b": ["a"],
        "c": ["b"],
        "d": ["a", "off"],
        "loop": ["loop"],
        "foreign": [],
    }
    entries = [
        {"package_name": name, "sproc_name": name, "depends_on": upstream}
        for name, upstream in dependencies.items()
    ]
    with warehouse.transaction() as transaction:
        register_loads(
            transaction,
            [
                *entries,
                {"package_name": "off", "sproc_name": "off", "is_active": False},
            ],
        )
    calls = []

    def fake_load(name, transaction, at):
        calls.append(name)
        if calls == ["a", "b"]:
            raise TimeoutError("the source does not answer")
        return ActionCounts(inserted=1)

    def run_cycle():
        loads = {
            name: partial(fake_load, name)
            for name in ("a", "b", "c", "d", "loop", "off")
        }
        return [
            status
            for _, status in collect_sorted_tuples(
                run_active_loads(warehouse, "night", loads), LOAD_ID, "status"
            )
        ]

    assert run_cycle() == [
        SUCCEEDED,
        FAILED,
        SKIPPED,
        SUCCEEDED,
        BLOCKED,
        NOT_INSTALLED,
    ]
    assert run_cycle() == [SUCCEEDED] * 4 + [BLOCKED, NOT_INSTALLED]
    assert calls == ["a", "b", "d", "b", "c"]
    assert collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()), "etl_audit_id", "sproc_name"
    ) == list(enumerate(calls, 1))


def test_registered_ledger_loads_run_from_extract_to_mart(spark, warehouse, sample_dir):
    attach(warehouse, sample_dir)
    report = run_active_loads(warehouse, "night", at=LOAD_TIME)
    assert report.count() == get_active_loads(warehouse.read(REGISTRY)).count()
    assert {
        row.sproc_name for row in report.collect() if row.status == SUCCEEDED
    } == set(LEDGER_LOADS)
    (mart_line_count,) = warehouse.read(LEDGER_MONTHLY).agg(F.sum("line_count")).first()
    assert (
        mart_line_count
        == warehouse.read(FACT_ENTRY).count()
        > FACT_ENTRY.read(spark, sample_dir).count()
    )

    freshness = load_freshness(spark, warehouse.root).filter(
        F.col("table_name") == FACT_ENTRY.name
    )
    assert freshness.first().last_success == LOAD_TIME


def test_registering_load_preserves_existing_entries(spark, awkward_dir):
    active_loads = registry_add_load(spark, awkward_dir)
    *existing_rows, new_row = sorted(active_loads.collect())
    registry = REGISTRY.read(spark, awkward_dir)
    assert existing_rows == collect_sorted_tuples(
        get_active_loads(registry), *active_loads.columns
    )
    assert new_row.etl_config_id == get_max_key(registry, LOAD_ID) + 1
    assert new_row.asDict().items() >= PAYEE_LOAD.items()
    assert new_row.modified_user
