"""Warehouse setup from input tables, and ingestion steps shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT
from starwright.functions.columns import all_not_null, first_matching_label
from starwright.functions.privacy import mask_contacts
from starwright.operators.dedup import deduplicate_by_id
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY
from starwright.session import run_concurrently
from starwright.sources import schemas
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED
from starwright.sources.table import Table
from starwright.storage.filesystem import Location
from starwright.storage.loading import accept_changes
from starwright.storage.scratch import new_scratch_path
from starwright.storage.warehouse import Transaction, Warehouse

INPUT_TABLES = (
    *(table for table in vars(schemas).values() if isinstance(table, Table)),
    DIM_ACCOUNT,
    FACT_ENTRY,
    AUDIT.changes,
)

# Salt for the built-in queries. In production, read the salt from a secret store and pass it to the jobs.
DEMO_SALT = "demo-salt"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`, which is either a directory of input tables or a warehouse root."""
    if not Warehouse.exists(spark, data_dir):
        return table.read(spark, data_dir)
    snapshot = Warehouse(spark, data_dir).snapshot()
    return AUDIT.read(snapshot) if table is AUDIT.base else snapshot.read(table)


def attach(
    warehouse: Warehouse, data_dir: str, tables: Iterable[Table] = INPUT_TABLES
) -> list[Table]:
    """Register and return the `tables` found in `data_dir`, without copying or modifying their files.

    Landing tables are replaced on each delivery. Other tables are attached only if missing from the warehouse.
    """
    with warehouse.transaction() as transaction:
        candidates = [
            table for table in tables if table.is_landing or not transaction.has(table)
        ]
        table_paths = _find_table_paths(warehouse.spark, data_dir, candidates)
        for table, paths in table_paths.items():
            transaction.point(table, paths)
    return list(table_paths)


def _find_table_paths(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> dict[Table, list[str]]:
    if Warehouse.exists(spark, data_dir):
        snapshot = Warehouse(spark, data_dir).snapshot()
        return {
            table: snapshot.folders(table) for table in tables if snapshot.has(table)
        }
    directory = Location(spark, data_dir)
    file_names = directory.names()
    base_path = directory.absolute()
    return {
        table: [table.location(base_path)]
        for table in tables
        if table.file_name in file_names
    }


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = INPUT_TABLES
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded from `data_dir`, which is never modified."""
    warehouse = create_empty_warehouse(spark)
    attach(warehouse, data_dir, tables)
    return warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def raw_table_for(table: Table) -> Table:
    """Return the raw-layer table that stores an unmodified copy of a landing table."""
    return table.at(f"raw/{table.name}")


def quarantine_table_for(table: Table) -> Table:
    """Return the quarantine table that stores a landing table's rejected rows, each with a `reason`."""
    return table.at(f"quarantine/{table.name}", reason="string")


def quarantine(
    transaction: Transaction, feed: Table, rows: DataFrame, reason: Column
) -> int:
    """Quarantine change records, deduplicated by change ID, and return the number newly added.

    Ledger lines keep everything a load needs, but the author is nulled and contact details in the memo are masked.
    """
    table = quarantine_table_for(feed)
    new_rows = deduplicate_by_id(rows, CHANGE_ID).join(
        transaction.read(table), CHANGE_ID, "left_anti"
    )
    if feed == ENTRY_FEED:
        new_rows = new_rows.withColumns(
            {"entered_by": F.lit(None).cast("string"), "memo": mask_contacts("memo")}
        )
    return transaction.append(table, new_rows.withColumn("reason", reason))


def quarantine_incomplete(
    transaction: Transaction, feed: Table, rows: DataFrame, required: Sequence[str]
) -> None:
    """Quarantine change records that have a null in any required column."""
    reason = first_matching_label(
        {f"missing {name}": F.col(name).isNull() for name in required}
    )
    quarantine(transaction, feed, rows.filter(~all_not_null(required)), reason)


def accept_or_quarantine(
    transaction: Transaction,
    feed: Table,
    rows: DataFrame,
    target: Table,
    key_cols: Sequence[str],
    required: Sequence[str],
) -> int:
    """Quarantine incomplete change records, pass the rest to `accept_changes`, and return the number accepted."""
    accept = partial(
        accept_changes,
        transaction,
        target,
        rows.filter(all_not_null(required)),
        key_cols,
    )
    return run_concurrently(
        transaction.spark,
        accept,
        partial(quarantine_incomplete, transaction, feed, rows, required),
    )[0]
