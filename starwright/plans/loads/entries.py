"""Load the ledger fact table."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT, Procedure, Run, to_log_counts
from starwright.control.definitions import DUPLICATE_KEYS
from starwright.functions.columns import all_not_null, sum_money
from starwright.functions.times import moment
from starwright.operators.actions import ACTION_COLUMN, ActionCounts
from starwright.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    repeated_keys,
    find_unresolved_keys,
)
from starwright.operators.dedup import get_latest_records, deduplicate_by_id
from starwright.operators.dimension import to_change_actions, plan_changes
from starwright.operators.fact import prefilter_by_source_keys, plan_fact_changes
from starwright.operators.keys import allocate_keys, get_max_key
from starwright.operators.lookup import VersionLookup
from starwright.operators.specs import NK_HASH, UPDATE_HASH, UPDATED
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    LINE_VALUES,
    LOAD_TIME,
    REQUIRED_LINE_COLUMNS,
    conform_lines,
    get_valid_line_changes,
    get_latest_accounts,
    get_latest_hashed_lines,
)
from starwright.plans.setup import (
    accept_or_quarantine,
    read_table,
    create_sandbox_warehouse,
)
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, ENTRY_FEED, ERROR_LOG
from starwright.sources.table import Table
from starwright.storage.loading import load_fact
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

PACKAGE = "pkg_fact_gl_entry"

# Each batch appends its accepted changes with their source values unmodified.
STG_ENTRY = Table(
    "staging/stg_gl_entry", **ENTRY_FEED.types_of(*LINE_KEY, *LINE_VALUES, CHANGE_ID)
)


def stage_entries(transaction: Transaction, feed: DataFrame) -> ActionCounts:
    """Stage the latest valid change per line, unless a newer one already arrived, and quarantine invalid changes."""
    return ActionCounts(
        inserted=accept_or_quarantine(
            transaction, ENTRY_FEED, feed, STG_ENTRY, LINE_KEY, REQUIRED_LINE_COLUMNS
        )
    )


def consume_staged_lines(transaction: Transaction) -> tuple[DataFrame, DataFrame]:
    """Consume staged changes not yet loaded into the fact; return the latest row per line and all conformed changes."""
    batch_count = len(transaction.unread_folders(STG_ENTRY, FACT_ENTRY.name))
    unread_df = transaction.take_unread(STG_ENTRY, FACT_ENTRY.name)
    staged_df = conform_lines(
        unread_df.withColumn("has_account", F.col("gl_string").isNotNull())
    )
    return (
        get_latest_records(staged_df, LINE_KEY, [CHANGE_ID])
        if batch_count > 1
        else staged_df
    ), staged_df


def load_lines(
    transaction: Transaction, lines_df: DataFrame, staged_df: DataFrame, at: datetime
) -> ActionCounts:
    """Upsert the output of `consume_staged_lines`, resolving each line's account version as of its posting time."""
    lookup = VersionLookup(transaction.read(DIM_ACCOUNT), ACCOUNTS)
    return load_fact(
        transaction,
        ENTRIES,
        lines_df,
        at,
        partial(lookup.as_of, time="posted_datetime", probe=staged_df),
    )


def load_feed(transaction: Transaction, feed: DataFrame, at: datetime) -> ActionCounts:
    """Stage landed changes and load them into the fact."""
    stage_entries(transaction, feed)
    return load_lines(transaction, *consume_staged_lines(transaction), at)


def reconcile_lines(
    transaction: Transaction, lines_df: DataFrame, at: datetime
) -> None:
    """Raise if any line is missing from the fact, or if rows written at time `at` violate its key constraints.

    Pre-existing violations are ignored.
    """
    lines_df = (
        lines_df if NK_HASH in lines_df.columns else ENTRIES.with_hashes(lines_df)
    )
    fact_df = prefilter_by_source_keys(transaction.read(FACT_ENTRY), lines_df)
    written_df = transaction.written(FACT_ENTRY).filter(F.col(UPDATED) == moment(at))
    version_hash = F.xxhash64(NK_HASH, UPDATE_HASH).alias("version")
    missing_df = find_unresolved_keys(
        lines_df.select(version_hash), fact_df.select(version_hash), ["version"]
    )
    enforce_constraints(
        {
            "staged lines that the fact lacks": missing_df,
            "repeated entry keys": repeated_keys(written_df, [ENTRIES.key]),
            "account keys without a member": find_unresolved_keys(
                written_df, transaction.read(DIM_ACCOUNT), [ACCOUNTS.key]
            ),
        }
    )


def _load_landed(transaction: Transaction, at: datetime) -> ActionCounts:
    return load_feed(transaction, transaction.read(ENTRY_FEED), at)


def _load_landed_strictly(transaction: Transaction, at: datetime) -> ActionCounts:
    """Load a source that guarantees one row per line, treating duplicate keys as errors rather than corrections."""
    feed = transaction.read(ENTRY_FEED)
    enforce_constraints(
        {DUPLICATE_KEYS: repeated_keys(feed.filter(all_not_null(LINE_KEY)), LINE_KEY)}
    )
    return load_feed(transaction, feed, at)


LOAD_ENTRIES = Procedure("dbo.usp_load_fact_gl_entry", _load_landed)
LOAD_UNIQUE_ENTRIES = Procedure(LOAD_ENTRIES.name, _load_landed_strictly)


def fact_totals(fact_df: DataFrame) -> DataFrame:
    """Return a single row with the fact's row count and total amount."""
    return fact_df.agg(
        F.count("*").alias("fact_rows"), sum_money("amount").alias("fact_amount")
    )


def fact_gl_entry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger fact after the nightly upsert inserts new lines and updates those whose hash changed."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    LOAD_ENTRIES.run(warehouse, PACKAGE, at=LOAD_TIME)
    return warehouse.read(FACT_ENTRY)


def fact_load_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a scheduled fact load by reusing the latest audit row's execution GUID; return the audit log."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    (guid,) = (
        AUDIT.read(warehouse.snapshot())
        .agg(F.max_by("execution_guid", "etl_audit_id"))
        .first()
    )
    LOAD_ENTRIES.run(warehouse, PACKAGE, execution_guid=guid or "", at=LOAD_TIME)
    return AUDIT.read(warehouse.snapshot()).select(
        "etl_audit_id",
        "execution_guid",
        "insert_count",
        "update_count",
        "end_time",
        "modified_datetime",
    )


def load_failure_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact totals and log entries after a load fails on duplicate source keys, or no rows if it succeeds."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    run = Run(warehouse, LOAD_UNIQUE_ENTRIES.name, PACKAGE).open()
    duplicate_key_count = 0
    try:
        run.execute(LOAD_UNIQUE_ENTRIES.load)
    except ConstraintViolation as error:
        duplicate_key_count = error.violations[DUPLICATE_KEYS]

    snapshot = warehouse.snapshot()
    audit_df = AUDIT.read(snapshot)
    errors_df = snapshot.read(ERROR_LOG)
    is_current_run = F.col("execution_guid") == run.execution_guid
    run_audit_df = audit_df.filter(is_current_run).selectExpr(
        "execution_guid",
        "packagename AS audit_packagename",
        "end_time AS audit_end_time",
    )
    totals_df = fact_totals(snapshot.read(FACT_ENTRY))
    return (
        errors_df.filter(is_current_run)
        .join(run_audit_df, "execution_guid")
        .select(
            F.lit(duplicate_key_count).cast("bigint").alias("repeated_keys"),
            *(
                totals_df.select(name).scalar().alias(name)
                for name in totals_df.columns
            ),
            audit_df.agg(F.count("*")).scalar().alias("audit_rows"),
            errors_df.agg(F.count("*")).scalar().alias("error_rows"),
            "audit_packagename",
            "audit_end_time",
            "error_id",
            F.col("packagename").alias("error_packagename"),
            "execution_guid",
            "seconds_ran",
            "error_message",
        )
    )


def fact_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return the state readers see after an uncommitted load, its restart and a rerun."""
    warehouse = create_sandbox_warehouse(spark, data_dir)

    def summarize_attempt(attempt: int, run: Run) -> DataFrame:
        committed_counts = to_log_counts(run.counts or ActionCounts())
        count_columns = (
            F.lit(count).cast("bigint").alias(name)
            for name, count in committed_counts.items()
        )
        return fact_totals(warehouse.read(FACT_ENTRY)).select(
            F.lit(attempt).alias("attempt"), *count_columns, "*"
        )

    interrupted_run = Run(warehouse, LOAD_ENTRIES.name, PACKAGE, LOAD_TIME).open()
    LOAD_ENTRIES.load(warehouse.begin(), LOAD_TIME)
    summary_dfs = [summarize_attempt(1, interrupted_run)]
    summary_dfs += [
        summarize_attempt(attempt, LOAD_ENTRIES.run(warehouse, PACKAGE, at=LOAD_TIME))
        for attempt in (2, 3)
    ]
    return reduce(DataFrame.union, summary_dfs)


def fact_change_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact load's planned inserts and updates with their new values, without applying them."""
    source_df = get_latest_hashed_lines(
        get_valid_line_changes(read_table(spark, data_dir, ENTRY_FEED))
    )
    with_source_key_df = source_df.withColumn("as_sent", F.struct(*LINE_KEY))
    changes_df = plan_fact_changes(
        read_table(spark, data_dir, FACT_ENTRY), with_source_key_df, ENTRIES, LOAD_TIME
    )
    return changes_df.select("as_sent.*", "gl_entry_key", ACTION_COLUMN, *LINE_VALUES)


def load_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the nightly dimension and fact loads and return their insert and update counts."""
    accounts_df = get_latest_accounts(read_table(spark, data_dir, ACCOUNT_FEED))
    account_plan = plan_changes(
        read_table(spark, data_dir, DIM_ACCOUNT), accounts_df, ACCOUNTS
    )
    changes_by_table = {
        ACCOUNTS.name: to_change_actions(account_plan, ACCOUNTS),
        ENTRIES.name: fact_change_actions(spark, data_dir),
    }
    action_dfs = (
        df.select(F.lit(name).alias("table_name"), ACTION_COLUMN)
        for name, df in changes_by_table.items()
    )
    return (
        reduce(DataFrame.union, action_dfs)
        .groupBy("table_name", ACTION_COLUMN)
        .agg(F.count("*").alias("row_count"))
    )


def surrogate_key_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate consecutive, deterministic surrogate keys to landed lines that are not yet in the fact."""
    fact_df = read_table(spark, data_dir, FACT_ENTRY)
    valid_df = read_table(spark, data_dir, ENTRY_FEED).filter(all_not_null(LINE_KEY))
    lines_df = deduplicate_by_id(
        valid_df.select(*LINE_KEY, ENTRIES.hashes()[NK_HASH].alias(NK_HASH)), NK_HASH
    )
    new_lines_df = lines_df.join(
        fact_df.select(NK_HASH).distinct(), NK_HASH, "left_anti"
    ).select(*lines_df.columns)
    return allocate_keys(
        materialize(new_lines_df),
        ENTRIES.key,
        get_max_key(fact_df, ENTRIES.key),
        NK_HASH,
    )
