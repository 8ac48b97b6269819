"""Chart of accounts loads: staging, the nightly dimension load and its variants."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT, Procedure, make_table_load
from starwright.functions.hashing import row_hash
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import get_latest_records
from starwright.operators.dimension import (
    to_change_actions,
    create_dimension,
    plan_changes,
)
from starwright.operators.history import build_history
from starwright.operators.keys import UNKNOWN_KEY, UNKNOWN_TEXT, allocate_keys
from starwright.operators.specs import (
    CURRENT,
    END,
    LOADED,
    START,
    UPDATED,
    DimensionSpec,
)
from starwright.operators.staging import snapshot_diff
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    LOAD_TIME,
    account_changes,
    conform_accounts,
    get_latest_accounts,
    prepare_staged_accounts,
    with_end_as_text,
)
from starwright.plans.setup import (
    accept_or_quarantine,
    quarantine_incomplete,
    read_table,
    create_sandbox_warehouse,
)
from starwright.session import run_concurrently
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, CHANGE_TIME, STG_ACCOUNT
from starwright.sources.table import Table
from starwright.storage.loading import (
    accept_changes,
    load_dimension,
    load_staging,
    filter_newer_than_applied,
)
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction, Warehouse

PACKAGE = "pkg_dim_chart_of_accounts"

# The changes applied by each batch: in source format for staging, and conformed for the dimension.
STAGED_CHANGES = STG_ACCOUNT.at(
    "staging/stg_account_accepted", source_record_id="bigint"
)
LOADED_CHANGES = Table(
    "staging/dim_account_accepted", **ACCOUNTS.attributes, source_record_id="bigint"
)

# The account dimension with every attribute tracked as SCD Type 2.
FULL_HISTORY = DimensionSpec(
    name="dim_account_history",
    key=ACCOUNTS.key,
    natural_key=ACCOUNTS.natural_key,
    type2={**ACCOUNTS.type1, **ACCOUNTS.type2},
)
DIM_ACCOUNT_HISTORY = FULL_HISTORY.table.at(FULL_HISTORY.table.path, version_no="int")


def get_landed_snapshot(feed: DataFrame) -> DataFrame:
    """Return the latest change for each account number, with source values unmodified."""
    changes = feed.filter(F.col("gl_string").isNotNull()).select(
        *STG_ACCOUNT.columns, CHANGE_ID
    )
    return get_latest_records(changes, ["gl_string"], [CHANGE_ID])


def stage_accounts(transaction: Transaction, feed: DataFrame) -> ActionCounts:
    """Upsert landed accounts by primary key, skipping stale changes and quarantining rows with a null key."""
    if not accept_or_quarantine(
        transaction, ACCOUNT_FEED, feed, STAGED_CHANGES, ["gl_string"], ["gl_string"]
    ):
        return ActionCounts()
    return load_staging(
        transaction, STG_ACCOUNT, transaction.written(STAGED_CHANGES), ["gl_string"]
    )


def load_accounts(
    transaction: Transaction,
    feed: DataFrame,
    at: datetime,
    spec: DimensionSpec = ACCOUNTS,
) -> ActionCounts:
    """Merge each account's latest landed change into the dimension, unless a newer one was already applied."""
    accept_changes(transaction, LOADED_CHANGES, account_changes(feed), ["gl_string"])
    return load_dimension(
        transaction, spec, spec.with_hashes(transaction.written(LOADED_CHANGES)), at
    )


def _load_landed(transaction: Transaction, at: datetime) -> ActionCounts:
    feed = transaction.read(ACCOUNT_FEED)
    quarantine_null_keys = partial(
        quarantine_incomplete, transaction, ACCOUNT_FEED, feed, ["gl_string"]
    )
    return run_concurrently(
        transaction.spark,
        partial(load_accounts, transaction, feed, at),
        quarantine_null_keys,
    )[0]


def _overwrite_with_landed(transaction: Transaction, at: datetime) -> ActionCounts:
    """Apply landed changes to the dimension in place, without keeping history.

    The changes are not recorded as loaded, since a full load may still need to version them.
    """
    feed = transaction.read(ACCOUNT_FEED)
    quarantine_incomplete(transaction, ACCOUNT_FEED, feed, ["gl_string"])
    changes = filter_newer_than_applied(
        transaction, LOADED_CHANGES, get_latest_accounts(feed), ["gl_string"]
    )
    return load_dimension(transaction, ACCOUNTS, changes, at, keep_history=False)


def _add_unknown_member(transaction: Transaction, at: datetime) -> ActionCounts:
    dimension = transaction.read(DIM_ACCOUNT)
    if not dimension.filter(F.col(ACCOUNTS.key) == UNKNOWN_KEY).isEmpty():
        return ActionCounts()
    # Overwrite rather than append, so that two concurrent jobs cannot both insert the unknown member.
    transaction.replace(
        DIM_ACCOUNT,
        dimension.unionByName(create_dimension(transaction.spark, ACCOUNTS, at)),
    )
    return ActionCounts(inserted=1)


def _load_staged(transaction: Transaction, at: datetime) -> ActionCounts:
    # Exclude the account number 'unknown', which would be treated as an update to the unknown member.
    accounts = prepare_staged_accounts(transaction.read(STG_ACCOUNT)).filter(
        F.col("gl_string") != UNKNOWN_TEXT
    )
    return load_dimension(transaction, ACCOUNTS, accounts, at)


def _rebuild_history(transaction: Transaction, at: datetime) -> ActionCounts:
    """Rebuild a pure SCD Type 2 dimension from the full change feed, using source timestamps as effective dates."""
    changes = account_changes(transaction.read(ACCOUNT_FEED))
    versions = materialize(build_history(changes, FULL_HISTORY, CHANGE_TIME, CHANGE_ID))
    keyed_versions = allocate_keys(
        versions, FULL_HISTORY.key, 0, row_hash("gl_string", "version_no")
    )
    history = FULL_HISTORY.with_hashes(keyed_versions).withColumns(
        {UPDATED: moment(at), LOADED: moment(at)}
    )
    return ActionCounts(inserted=transaction.replace(DIM_ACCOUNT_HISTORY, history))


MERGE_STAGING = Procedure(
    "dbo.usp_merge_stg_account", make_table_load(ACCOUNT_FEED, stage_accounts)
)
LOAD_ACCOUNTS = Procedure("dbo.usp_load_dim_chart_of_accounts", _load_landed)
OVERWRITE_ACCOUNTS = Procedure(LOAD_ACCOUNTS.name, _overwrite_with_landed)
LOAD_STAGED_ACCOUNTS = Procedure(LOAD_ACCOUNTS.name, _load_staged)
ADD_UNKNOWN_ACCOUNT = Procedure("dbo.usp_add_unknown_account", _add_unknown_member)
REBUILD_HISTORY = Procedure("dbo.usp_rebuild_dim_account_history", _rebuild_history)


def read_account_versions(warehouse: Warehouse) -> DataFrame:
    """Read all committed account versions except the unknown member, formatted for display."""
    return with_end_as_text(
        warehouse.read(DIM_ACCOUNT).filter(F.col(ACCOUNTS.key) != UNKNOWN_KEY)
    )


def stg_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed accounts by primary key and return the staging table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    MERGE_STAGING.run(warehouse, "pkg_stg_account", at=LOAD_TIME)
    return warehouse.read(STG_ACCOUNT)


def account_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts inserted, updated or deleted in the landed snapshot relative to staging."""
    landed = get_landed_snapshot(read_table(spark, data_dir, ACCOUNT_FEED))
    return snapshot_diff(
        read_table(spark, data_dir, STG_ACCOUNT), landed, ["gl_string"]
    )


def account_conform_and_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every landed account change and add its three change-detection hashes."""
    changes = (
        read_table(spark, data_dir, ACCOUNT_FEED)
        .select(CHANGE_ID, *ACCOUNTS.attributes)
        .distinct()
    )
    return ACCOUNTS.with_hashes(conform_accounts(changes))


def dim_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after the nightly load of new members, Type 1 overwrites and Type 2 versions."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    LOAD_ACCOUNTS.run(warehouse, PACKAGE, at=LOAD_TIME)
    return read_account_versions(warehouse)


def dim_account_load_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after an SCD Type 1 load, which upserts members without keeping history."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    OVERWRITE_ACCOUNTS.run(warehouse, PACKAGE, at=LOAD_TIME)
    return read_account_versions(warehouse)


def dim_account_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension, including the unknown member, after its initial load from staging."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [STG_ACCOUNT])
    LOAD_STAGED_ACCOUNTS.run(warehouse, PACKAGE, at=LOAD_TIME)
    return with_end_as_text(warehouse.read(DIM_ACCOUNT))


def dim_load_manual_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record that a manually triggered dimension load creates and completes."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    run = LOAD_ACCOUNTS.run(warehouse, PACKAGE)
    audit_record = AUDIT.read(warehouse.snapshot()).filter(
        F.col("execution_guid") == run.execution_guid
    )
    return audit_record.drop(
        "error_count",
        "duration_seconds",
        "status",
        "created_datetime",
        "modified_datetime",
    )


def dim_change_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension load and return the planned row-level actions."""
    source = get_latest_accounts(read_table(spark, data_dir, ACCOUNT_FEED))
    return to_change_actions(
        plan_changes(read_table(spark, data_dir, DIM_ACCOUNT), source, ACCOUNTS),
        ACCOUNTS,
    )


def dim_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full account history rebuilt from the change feed, using source timestamps as effective dates."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [ACCOUNT_FEED])
    REBUILD_HISTORY.run(warehouse, PACKAGE, at=LOAD_TIME)
    versions = with_end_as_text(warehouse.read(DIM_ACCOUNT_HISTORY))
    return versions.select(
        "gl_string", "version_no", *FULL_HISTORY.type2, START, END, CURRENT
    )
