"""Tests for the audit and error log records written by a load."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from starwright.catalog import get_reference_sql
from starwright.control.audit import AUDIT, Procedure, Run, close_run
from starwright.operators.actions import ActionCounts
from starwright.operators.keys import get_max_key
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.loads.accounts import dim_change_actions, dim_load_manual_run
from starwright.plans.loads.entries import load_failure_rollback
from starwright.plans.monitoring.errors import with_message_fields
from starwright.plans.monitoring.runs import close_out_audit
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG
from starwright.sources.table import Table
from starwright.storage.warehouse import Warehouse
from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.faults import outage_when_publishing
from tests.support.frames import collect_dicts, collect_sorted_tuples

NUMBERS = Table("core/numbers", id="bigint")
GUID_PATTERN = r"\{[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}\}"


def add_numbers(transaction, at):
    return ActionCounts(
        inserted=transaction.append(NUMBERS, transaction.spark.range(4))
    )


def add_numbers_and_fail(transaction, at):
    add_numbers(transaction, at)
    raise ValueError("bad row " * 300)


def test_manual_run_creates_audit_row_before_load_and_stores_zero_as_null(warehouse):
    def load(transaction, at):
        assert collect_sorted_tuples(
            AUDIT.read(warehouse.snapshot()), "packagename", "end_time"
        ) == [("Manual", None)]
        return add_numbers(transaction, at)

    Procedure("dbo.add", load).run(warehouse, "pkg_numbers", at=LOAD_TIME)
    columns = (
        "etl_audit_id",
        "package_id",
        "sproc_name",
        "insert_count",
        "update_count",
        "end_time",
    )
    assert collect_sorted_tuples(AUDIT.read(warehouse.snapshot()), *columns) == [
        (1, -1, "dbo.add", 4, None, LOAD_TIME)
    ]
    assert warehouse.snapshot().has(ERROR_LOG)


def test_scheduled_run_does_not_set_end_time(warehouse):
    guid = Run(warehouse, "dbo.add", "pkg_numbers").open(package_id=7).execution_guid
    Procedure("dbo.add", add_numbers).run(warehouse, "pkg_numbers", guid, at=LOAD_TIME)
    columns = ("packagename", "insert_count", "end_time", "modified_datetime")
    assert collect_sorted_tuples(AUDIT.read(warehouse.snapshot()), *columns) == [
        ("pkg_numbers", 4, None, LOAD_TIME)
    ]


def test_unknown_guid_loads_data_without_recording_counts(warehouse):
    Procedure("dbo.add", add_numbers).run(warehouse, "pkg_numbers", "{no such run}")
    assert warehouse.read(NUMBERS).count() == 4
    assert AUDIT.read(warehouse.snapshot()).isEmpty()


def test_failed_load_rolls_back_logs_error_and_reraises(warehouse):
    with pytest.raises(ValueError, match="bad row"):
        Procedure("dbo.add", add_numbers_and_fail).run(warehouse, "pkg_numbers")
    assert warehouse.read(NUMBERS).isEmpty()
    (run,), (error,) = collect_dicts(AUDIT.read(warehouse.snapshot())), collect_dicts(
        with_message_fields(warehouse.read(ERROR_LOG))
    )
    assert (run["packagename"], run["end_time"], run["insert_count"]) == (
        "Manual",
        None,
        None,
    )
    assert (error["packagename"], error["execution_guid"]) == (
        "pkg_numbers",
        run["execution_guid"],
    )
    assert (error["parsed"], error["procedure_name"], len(error["error_message"])) == (
        True,
        "add",
        1000,
    )


def test_counts_are_not_recorded_when_publish_fails(warehouse):
    with outage_when_publishing(warehouse, NUMBERS):
        Procedure("dbo.add", add_numbers).run(warehouse, "pkg_numbers")
    assert collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()), "insert_count", "end_time"
    ) == [(None, None)]


def test_concurrent_runs_get_unique_audit_ids(spark, warehouse):
    def run_load(_):
        Procedure("dbo.add", add_numbers).run(
            Warehouse(spark, warehouse.root), "pkg_numbers"
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_load, range(4)))
    assert collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()), "etl_audit_id", "insert_count"
    ) == [(1, 4), (2, 4), (3, 4), (4, 4)]
    assert warehouse.read(NUMBERS).count() == 16


def test_run_closed_during_load_keeps_end_time_and_counts(warehouse):
    guid = Run(warehouse, "dbo.add", "pkg_numbers").open(package_id=7).execution_guid

    def load(transaction, at):
        close_run(warehouse, guid)
        close_out_audit(warehouse)
        return add_numbers(transaction, at)

    Procedure("dbo.add", load).run(warehouse, "pkg_numbers", guid)
    load_run, close_out_run = (
        AUDIT.read(warehouse.snapshot()).orderBy("etl_audit_id").collect()
    )
    assert (load_run.insert_count, load_run.status, bool(load_run.end_time)) == (
        4,
        "Succeeded",
        True,
    )
    assert (
        close_out_run.update_count,
        close_out_run.status,
        bool(close_out_run.end_time),
    ) == (1, None, True)


def test_runs_can_open_and_close_during_audit_close_out(warehouse):
    earlier_run = Run(warehouse, "dbo.add", "pkg_numbers").open()
    original_fold = AUDIT.fold

    def fold_with_concurrent_runs(transaction, df):
        earlier_run.execute(add_numbers)
        Procedure("dbo.add", add_numbers).run(warehouse, "pkg_numbers")
        original_fold(transaction, df)

    with patch.object(AUDIT, "fold", fold_with_concurrent_runs):
        close_out_audit(warehouse)
    closed_runs_df = AUDIT.read(warehouse.snapshot()).filter("end_time IS NOT NULL")
    assert collect_sorted_tuples(
        closed_runs_df, "etl_audit_id", "insert_count", "error_count"
    ) == [(1, 4, 0), (2, None, None), (3, 4, None)]


def test_manual_dimension_load_records_action_counts(spark, awkward_dir):
    (audit_row,) = collect_dicts(dim_load_manual_run(spark, awkward_dir))
    action_counts = Counter(
        run_sql(get_reference_sql(dim_change_actions), awkward_dir)[
            "action_type"
        ].to_pylist()
    )
    assert (audit_row["insert_count"], audit_row["update_count"]) == (
        action_counts["INSERT"],
        action_counts["UPDATE"],
    )
    assert audit_row["etl_audit_id"] > get_max_key(
        AUDIT_LOG.read(spark, awkward_dir), "etl_audit_id"
    )
    assert re.fullmatch(GUID_PATTERN, audit_row["execution_guid"])
    assert audit_row["start_time"] <= audit_row["end_time"]


def test_duplicate_source_keys_leave_fact_table_unchanged(spark, awkward_dir):
    expected_sql = """
        SELECT
            (
                SELECT count(journal_no || line_no)
                FROM (SELECT journal_no, line_no FROM gl_entry_intermediate GROUP BY ALL HAVING count(*) > 1)
            ) AS repeated_keys,
            count(*) AS fact_rows,
            sum(amount)::DECIMAL(28, 2) AS fact_amount,
            (SELECT count(*) + 1 FROM etl_audit) AS audit_rows,
            (SELECT count(*) + 1 FROM etl_error_log) AS error_rows,
            'Manual' AS audit_packagename,
            NULL::TIMESTAMP AS audit_end_time,
            100000 AS error_id,
            'pkg_fact_gl_entry' AS error_packagename
        FROM fact_gl_entry
    """
    state_df = load_failure_rollback(spark, awkward_dir)
    assert_matches_sql(
        state_df.drop("execution_guid", "seconds_ran", "error_message"),
        expected_sql,
        awkward_dir,
    )
