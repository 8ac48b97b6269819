"""Tests for the written output of incremental marts, governed exports and access scripts."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from starwright.operators.constraints import ConstraintViolation
from starwright.plans.access.scripts import (
    PERMISSION_SCRIPT,
    ROLE_SCRIPT,
    permission_script,
    build_role_statements,
    write_permission_script,
    write_role_script,
)
from starwright.plans.ledger import DIM_ACCOUNT, ENTRIES, FACT_ENTRY
from starwright.plans.marts.export import EXPENSES_OF_2024, EXPORT_LOG, export_lines
from starwright.plans.marts.ledger import LEDGER_MONTHLY, PUBLISH_LEDGER_MART
from starwright.plans.marts.totals import (
    LAST_CHANGES,
    TOTALS,
    build_totals,
    refresh_totals,
)
from starwright.plans.setup import attach
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED, ERROR_LOG, PRINCIPALS
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables


def read_output_lines(folder):
    files = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_refresh_rewrites_only_changed_month_partitions(spark, warehouse, tmp_path):
    def make_line(line_no, month):
        posted_at = datetime(2025, month, 9)
        return {
            "journal_no": "J",
            "line_no": line_no,
            "gl_string": "1",
            "posted_datetime": posted_at,
            "amount": Decimal(5),
        }

    moved_to_march = make_line(2, month=3) | {CHANGE_ID: 1}
    fact_rows = [
        make_line(line_no, month=line_no) | {ENTRIES.key: line_no} for line_no in (1, 2)
    ]
    attach(
        warehouse,
        write_input_tables(
            tmp_path, {FACT_ENTRY: fact_rows, ENTRY_FEED: [moved_to_march]}
        ),
    )
    with warehouse.transaction() as transaction:
        build_totals(transaction)
    folders = [warehouse.snapshot().folders(TOTALS)]
    for _ in range(2):
        with warehouse.transaction() as transaction:
            refresh_totals(transaction, transaction.read(ENTRY_FEED))
        folders.append(warehouse.snapshot().folders(TOTALS))

    assert collect_sorted_tuples(warehouse.read(TOTALS), "month", "line_count") == [
        (date(2025, 1, 1), 1),
        (date(2025, 3, 1), 1),
    ]
    after_build, after_refresh, after_rerun = folders
    assert set(after_build) & set(after_refresh) == {
        folder for folder in after_build if folder.endswith("2025-01-01")
    }
    assert after_rerun == after_refresh
    assert warehouse.read(LAST_CHANGES).isEmpty()


def test_build_totals_rejects_fact_rows_with_null_keys(warehouse, tmp_path):
    attach(
        warehouse,
        write_input_tables(tmp_path, {FACT_ENTRY: [{"journal_no": "J", "line_no": 1}]}),
    )
    with pytest.raises(ConstraintViolation, match="without a key"):
        build_totals(warehouse.begin())


def test_mart_is_not_published_when_reconciliation_fails(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    with warehouse.transaction() as transaction:
        transaction.append(DIM_ACCOUNT, transaction.read(DIM_ACCOUNT))
    with pytest.raises(ConstraintViolation, match="differ from the fact"):
        PUBLISH_LEDGER_MART.run(warehouse, "pkg")
    assert not warehouse.snapshot().has(LEDGER_MONTHLY)


def test_export_is_written_in_order_and_logged(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    export_lines(warehouse, replace(EXPENSES_OF_2024, row_limit=7))
    (log_entry,) = warehouse.read(EXPORT_LOG).collect()
    assert (
        log_entry.requested_by,
        log_entry.account_type,
        log_entry.exported_rows,
    ) == ("analyst_07", "Expense", 7)
    rows = list(csv.DictReader(read_output_lines(log_entry.folder)))
    assert [(row["position"], row["truncated"]) for row in rows] == [
        (str(position), "true") for position in range(1, 8)
    ]


def test_export_parameters_are_safe_from_sql_injection(warehouse, sample_dir):
    attach(warehouse, sample_dir)
    # Synthetic SQL injection payload.
    assert export_lines(
        warehouse, replace(EXPENSES_OF_2024, account_type="x' OR '1' = '1")
    ).isEmpty()


@pytest.mark.parametrize(
    "fault",
    [
        {"requested_by": " "},
        {"requested_by": None},
        {"row_limit": None},
        {"row_limit": 0},
    ],
)
def test_export_requires_requester_and_row_limit(warehouse, fault):
    with pytest.raises(ValueError, match="an export needs"):
        export_lines(warehouse, replace(EXPENSES_OF_2024, **fault))
    assert [
        "an export needs" in error.error_message
        for error in warehouse.read(ERROR_LOG).collect()
    ] == [True]


def test_role_script_has_existence_checks_and_creates_roles_first(spark, warehouse):
    principals = [
        {"principal_id": 1, "name": "a]nn", "type": "S", "member_of": ["z'ed"]},
        {"principal_id": 2, "name": "z'ed", "type": "R"},
    ]
    write_role_script(
        warehouse, build_role_statements(PRINCIPALS.rows(spark, principals))
    )
    create_role_sql, add_member_sql = read_output_lines(
        *warehouse.snapshot().folders(ROLE_SCRIPT)
    )
    assert (
        create_role_sql
        == "IF DATABASE_PRINCIPAL_ID(N'z''ed') IS NULL CREATE ROLE [z'ed];"
    )
    assert add_member_sql.startswith("IF DATABASE_PRINCIPAL_ID(N'a]nn') NOT IN (")
    assert add_member_sql.endswith(") ALTER ROLE [z'ed] ADD MEMBER [a]]nn];")


def test_permission_script_orders_grants_before_denies(spark, warehouse, awkward_dir):
    statements_df = permission_script(spark, awkward_dir)
    write_permission_script(warehouse, statements_df)
    lines = read_output_lines(*warehouse.snapshot().folders(PERMISSION_SCRIPT))
    assert sorted(zip(lines)) == collect_sorted_tuples(statements_df)
    assert [keyword for keyword, _ in groupby(line.split()[0] for line in lines)] == [
        "GRANT",
        "DENY",
    ]
