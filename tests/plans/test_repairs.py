"""Repairs resolve data quality violations and are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import (
    find_current_row_violations,
    find_interval_violations,
    find_orphans,
    repeated_keys,
    find_hash_mismatches,
)
from starwright.operators.specs import UPDATED
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    LOAD_TIME,
)
from starwright.plans.loads.accounts import LOAD_ACCOUNTS
from starwright.plans.loads.migrations import ACCOUNTS_WITH_PARENT, ADD_PARENT, PARENT
from starwright.plans.loads.repairs import (
    KEY_REPAIRS,
    REKEY_ENTRIES,
    DEDUPLICATE_ENTRIES,
    DUPLICATE_ENTRIES,
    REPAIR_ACCOUNTS,
)
from starwright.plans.setup import attach
from tests.support.frames import collect_sorted_tuples


def run_twice(procedure, warehouse):
    first_run, second_run = (
        procedure.run(warehouse, "pkg", at=LOAD_TIME) for _ in range(2)
    )
    assert first_run.counts != second_run.counts == ActionCounts()
    return first_run.counts


def test_repaired_scd2_history_is_contiguous_and_preserves_all_versions(
    spark, warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    run_twice(REPAIR_ACCOUNTS, warehouse)
    dimension_df = warehouse.read(DIM_ACCOUNT)
    assert collect_sorted_tuples(dimension_df, ACCOUNTS.key) == collect_sorted_tuples(
        DIM_ACCOUNT.read(spark, awkward_dir), ACCOUNTS.key
    )
    members_df = dimension_df.filter("account_key != -1")
    assert (
        find_interval_violations(members_df, ACCOUNTS)
        .filter("fault != 'empty'")
        .isEmpty()
    )
    assert (
        find_current_row_violations(members_df, ACCOUNTS)
        .filter("current_rows > 1")
        .isEmpty()
    )
    assert find_hash_mismatches(members_df, ACCOUNTS).isEmpty()


def test_duplicate_lines_are_archived_and_counted_as_deleted(
    spark, warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    counts = run_twice(DEDUPLICATE_ENTRIES, warehouse)
    fact_df = warehouse.read(FACT_ENTRY)
    duplicates_df = warehouse.read(DUPLICATE_ENTRIES)
    assert repeated_keys(fact_df, LINE_KEY).isEmpty()
    assert collect_sorted_tuples(
        fact_df.union(duplicates_df.drop("kept_key"))
    ) == collect_sorted_tuples(FACT_ENTRY.read(spark, awkward_dir))
    assert collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()).select("delete_count").dropna()
    ) == [(counts.deleted,)]


def test_rekeying_leaves_no_orphans_and_timestamps_only_repaired_rows(
    warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    counts = run_twice(REKEY_ENTRIES, warehouse)
    fact_df = warehouse.read(FACT_ENTRY)
    repairs = collect_sorted_tuples(
        warehouse.read(KEY_REPAIRS), ENTRIES.key, "new_account_key"
    )
    assert find_orphans(
        fact_df.filter("account_key != -1"), warehouse.read(DIM_ACCOUNT), [ACCOUNTS.key]
    ).isEmpty()
    assert (
        collect_sorted_tuples(
            fact_df.filter(F.col(UPDATED) == moment(LOAD_TIME)),
            ENTRIES.key,
            "account_key",
        )
        == repairs
    )
    assert counts == ActionCounts(updated=len(repairs))


def test_column_migration_is_idempotent_and_blocks_loads_with_old_schema(
    warehouse, sample_dir
):
    attach(warehouse, sample_dir)
    run_twice(ADD_PARENT, warehouse)
    unknown_member_df = warehouse.read(ACCOUNTS_WITH_PARENT.table).filter(
        "account_key = -1"
    )
    assert collect_sorted_tuples(unknown_member_df, PARENT) == [("unknown",)]
    with pytest.raises(ValueError, match=f"has gained {PARENT}"):
        LOAD_ACCOUNTS.run(warehouse, "pkg")
