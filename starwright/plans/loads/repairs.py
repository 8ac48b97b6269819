"""Audited repairs that restore unique and foreign key integrity in the ledger star schema. Each logs its changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import find_orphans
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.lookup import VersionLookup
from starwright.operators.repair import compute_version_repairs, find_duplicate_rows
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    LOAD_TIME,
    with_end_as_text,
)
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.table import Table
from starwright.storage.loading import overwrite_rows
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

PACKAGE = "pkg_repair_ledger"

KEY_REPAIRS = Table(
    "admin/fact_key_repairs",
    gl_entry_key="bigint",
    old_account_key="bigint",
    new_account_key="bigint",
    repaired_datetime="timestamp_ntz",
)
VERSION_REPAIRS = DIM_ACCOUNT.at("admin/dim_account_repairs")
DUPLICATE_ENTRIES = FACT_ENTRY.at("quarantine/repeated_gl_entries", kept_key="bigint")


def compute_key_repairs(fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Return corrected account keys for fact rows that are orphaned or reference the unknown member.

    Each line resolves to the version valid at its posting time. Because accounts can arrive after their
    first lines, the lookup falls back to the earliest later version.
    """
    members_df = dimension_df.filter(F.col("account_key") != UNKNOWN_KEY)
    lines_df = fact_df.select(
        "gl_entry_key", "gl_string", "posted_datetime", "account_key"
    )
    orphans_df = find_orphans(lines_df, members_df, ["account_key"]).withColumnRenamed(
        "account_key", "old_account_key"
    )
    lookup = VersionLookup(members_df, ACCOUNTS)
    as_of_df = materialize(lookup.as_of(orphans_df, "posted_datetime", probe=lines_df))
    is_matched = F.col("account_key") != UNKNOWN_KEY
    fallback_df = lookup.next_after(
        as_of_df.filter(~is_matched).drop("account_key"), "posted_datetime"
    )
    return (
        as_of_df.filter(is_matched)
        .unionByName(fallback_df)
        .filter(F.col("account_key") != F.col("old_account_key"))
        .select(
            "gl_entry_key",
            "old_account_key",
            F.col("account_key").alias("new_account_key"),
        )
    )


def _rekey(transaction: Transaction, at: datetime) -> ActionCounts:
    fact_df = transaction.read(FACT_ENTRY)
    repairs_df = compute_key_repairs(fact_df, transaction.read(DIM_ACCOUNT))
    transaction.append(
        KEY_REPAIRS, repairs_df.withColumn("repaired_datetime", moment(at))
    )
    rekeyed_df = fact_df.join(transaction.written(KEY_REPAIRS), ENTRIES.key).withColumn(
        "account_key", F.col("new_account_key")
    )
    return overwrite_rows(transaction, FACT_ENTRY, ENTRIES.key, rekeyed_df, at)


def _repair_history(transaction: Transaction, at: datetime) -> ActionCounts:
    dimension_df = transaction.read(DIM_ACCOUNT)
    if repair_count := transaction.append(
        VERSION_REPAIRS, compute_version_repairs(dimension_df, ACCOUNTS, at)
    ):
        repaired_df = transaction.written(VERSION_REPAIRS)
        transaction.replace(
            DIM_ACCOUNT,
            dimension_df.join(repaired_df, ACCOUNTS.key, "left_anti").unionByName(
                repaired_df
            ),
        )
    return ActionCounts(updated=repair_count)


def _deduplicate_entries(transaction: Transaction, at: datetime) -> ActionCounts:
    fact_df = transaction.read(FACT_ENTRY)
    if duplicate_count := transaction.append(
        DUPLICATE_ENTRIES, find_duplicate_rows(fact_df, ENTRIES)
    ):
        transaction.amend(
            FACT_ENTRY,
            transaction.written(DUPLICATE_ENTRIES).select(ENTRIES.key),
            fact_df.limit(0),
        )
    return ActionCounts(deleted=duplicate_count)


REKEY_ENTRIES = Procedure("dbo.usp_rekey_fact_gl_entry", _rekey)
REPAIR_ACCOUNTS = Procedure("dbo.usp_repair_dim_chart_of_accounts", _repair_history)
DEDUPLICATE_ENTRIES = Procedure(
    "dbo.usp_deduplicate_fact_gl_entry", _deduplicate_entries
)


def fact_rekey_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey fact rows for late-arriving accounts and return the old and new account keys."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    REKEY_ENTRIES.run(warehouse, PACKAGE, at=LOAD_TIME)
    return warehouse.read(KEY_REPAIRS).drop("repaired_datetime")


def dim_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix overlaps, gaps and multiple current versions in the account history and return the repaired versions."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    REPAIR_ACCOUNTS.run(warehouse, PACKAGE, at=LOAD_TIME)
    return with_end_as_text(warehouse.read(VERSION_REPAIRS))


def fact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger fact and return the duplicate rows that were moved to quarantine."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    DEDUPLICATE_ENTRIES.run(warehouse, PACKAGE, at=LOAD_TIME)
    return warehouse.read(DUPLICATE_ENTRIES).select(
        ENTRIES.key, "kept_key", *LINE_KEY, "amount"
    )
