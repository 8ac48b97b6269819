"""Audited migrations of a live dimension: schema evolution and version compaction."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.control.definitions import DUPLICATE_KEYS, DimensionLoad, Transformation
from starwright.functions.columns import MONEY_TOTAL_TYPE, sum_money, or_default
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import enforce_constraints, repeated_keys
from starwright.operators.dedup import get_earliest_records, get_latest_records
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.reshape import backfill_attribute, find_redundant_versions
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    CURRENT,
    START,
    TYPE2_HASH,
    UPDATED,
    DimensionSpec,
)
from starwright.plans.ledger import (
    ACCOUNTS,
    ALL_ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LOAD_TIME,
    normalize_account_number,
)
from starwright.plans.loads.accounts import LOAD_ACCOUNTS, PACKAGE
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, STG_ACCOUNT
from starwright.sources.table import Table
from starwright.storage.scratch import materialize, materialize_and_measure
from starwright.storage.warehouse import Snapshot, Transaction

PARENT = "parent_gl_string"
ACCOUNTS_WITH_PARENT = replace(ALL_ACCOUNTS, type2={**ACCOUNTS.type2, PARENT: "string"})

MERGED_VERSIONS = Table(
    "admin/merged_account_versions",
    account_key="bigint",
    kept_key="bigint",
    moved_lines="bigint",
    merged_datetime="timestamp_ntz",
)


@dataclass(frozen=True)
class AddAttribute:
    """Migrate an existing dimension to `spec`, which declares the new `attribute` as SCD Type 1 or Type 2.

    `backfill` supplies the attribute's value for each natural key. Reruns are no-ops. After the migration, jobs
    whose schema lacks the attribute are rejected.
    """

    spec: DimensionSpec
    attribute: str
    backfill: Transformation

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        table = self.spec.table
        if not transaction.require_column(table, self.attribute):
            return ActionCounts()
        values_df = materialize(
            self.backfill(transaction).select(*self.spec.natural_key, self.attribute)
        )
        enforce_constraints(
            {DUPLICATE_KEYS: repeated_keys(values_df, list(self.spec.natural_key))}
        )
        backfilled_df = backfill_attribute(
            transaction.read(table), self.spec, self.attribute, values_df
        )
        return ActionCounts(updated=transaction.replace(table, backfilled_df))


def _normalize_account_numbers(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.withColumns(
        {name: normalize_account_number(name) for name in ("gl_string", PARENT)}
    )


def _read_staged_parents(snapshot: Snapshot) -> DataFrame:
    staged_df = snapshot.read(STG_ACCOUNT).withColumn("as_sent", F.col("gl_string"))
    return get_earliest_records(
        _normalize_account_numbers(staged_df), ["gl_string"], ["as_sent"]
    )


def _read_landed_accounts(snapshot: Snapshot) -> DataFrame:
    return get_latest_records(
        _normalize_account_numbers(
            snapshot.read(ACCOUNT_FEED).filter("gl_string IS NOT NULL")
        ),
        ["gl_string"],
        [CHANGE_ID],
    )


def _compact_versions(transaction: Transaction, at: datetime) -> ActionCounts:
    """Merge redundant account versions and rekey their fact rows.

    Both tables are committed atomically, so readers never see a line that references a removed version.
    """
    dimension_df = transaction.read(DIM_ACCOUNT)
    redundant_df, redundant_metrics = materialize_and_measure(
        find_redundant_versions(dimension_df, ACCOUNTS), versions=F.count("*")
    )
    if not redundant_metrics["versions"]:
        return ActionCounts()
    start_times_df, retained_metrics = materialize_and_measure(
        redundant_df.select(
            F.col("kept_key").alias(ACCOUNTS.key), "first_start"
        ).distinct(),
        versions=F.count("*"),
    )
    updated_at = F.when(F.col("first_start").isNotNull(), moment(at))
    validity_updates = {
        START: F.coalesce("first_start", START),
        UPDATED: F.coalesce(updated_at, UPDATED),
    }
    remaining_df = dimension_df.join(redundant_df, ACCOUNTS.key, "left_anti").join(
        start_times_df, ACCOUNTS.key, "left"
    )
    transaction.replace(DIM_ACCOUNT, remaining_df.withColumns(validity_updates))

    lines_df, rekey_metrics = materialize_and_measure(
        salted_join(transaction.read(FACT_ENTRY), redundant_df, [ACCOUNTS.key]),
        lines=F.count("*"),
    )
    if rekey_metrics["lines"]:
        rekeyed_df = lines_df.withColumns(
            {ACCOUNTS.key: F.col("kept_key"), UPDATED: moment(at)}
        )
        transaction.amend(FACT_ENTRY, lines_df.select(ENTRIES.key), rekeyed_df)
    line_counts_df = lines_df.groupBy(ACCOUNTS.key).agg(
        F.count("*").alias("moved_lines")
    )
    merge_log_df = redundant_df.join(line_counts_df, ACCOUNTS.key, "left").fillna(
        {"moved_lines": 0}
    )
    transaction.append(
        MERGED_VERSIONS, merge_log_df.withColumn("merged_datetime", moment(at))
    )
    return ActionCounts(
        updated=retained_metrics["versions"] + rekey_metrics["lines"],
        deleted=redundant_metrics["versions"],
    )


ADD_PARENT = Procedure(
    "dbo.usp_add_parent_account",
    AddAttribute(ACCOUNTS_WITH_PARENT, PARENT, _read_staged_parents),
)
LOAD_ACCOUNTS_WITH_PARENT = Procedure(
    LOAD_ACCOUNTS.name, DimensionLoad(ACCOUNTS_WITH_PARENT, _read_landed_accounts)
)
COMPACT_ACCOUNTS = Procedure("dbo.usp_compact_dim_chart_of_accounts", _compact_versions)


def dim_add_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parent account as a Type 2 attribute, load the next batch and return the account versions."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    spec = ACCOUNTS_WITH_PARENT
    for procedure in (ADD_PARENT, LOAD_ACCOUNTS_WITH_PARENT):
        procedure.run(warehouse, PACKAGE, at=LOAD_TIME)
    versions_df = spec.members(warehouse.read(spec.table))
    return versions_df.select(
        spec.key, *spec.natural_key, *spec.type2, TYPE2_HASH, START, CURRENT
    )


def dim_version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge account versions that have no Type 2 change and return the remaining versions with their line totals."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    COMPACT_ACCOUNTS.run(warehouse, PACKAGE, at=LOAD_TIME)
    grouped_merges = warehouse.read(MERGED_VERSIONS).groupBy(
        F.col("kept_key").alias(ACCOUNTS.key)
    )
    merge_counts_df = grouped_merges.agg(
        F.count("*").alias("removed_versions"),
        F.sum("moved_lines").alias("moved_lines"),
    )
    grouped_lines = warehouse.read(FACT_ENTRY).groupBy(ACCOUNTS.key)
    totals_df = grouped_lines.agg(
        F.count("*").alias("line_count"), sum_money("amount").alias("amount")
    )
    return (
        warehouse.read(DIM_ACCOUNT)
        .filter(F.col(ACCOUNTS.key) != UNKNOWN_KEY)
        .select(ACCOUNTS.key, "gl_string", START, CURRENT)
        .join(merge_counts_df, ACCOUNTS.key, "left")
        .join(totals_df, ACCOUNTS.key, "left")
        .withColumn("amount", or_default("amount", 0).cast(MONEY_TOTAL_TYPE))
        .fillna(0, ["removed_versions", "moved_lines", "line_count"])
    )
