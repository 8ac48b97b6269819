"""Load execution with audit and error logging.

The audit row is committed before the load starts, so it survives a failure. Row counts are committed
atomically with the data, in the same transaction. On failure, one error row is written, the audit row
stays open and the exception is re-raised.
"""

from __future__ import annotations

import logging
import socket
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.control.rules import enforce_rules
from starwright.functions.columns import named_struct
from starwright.functions.times import now
from starwright.operators.actions import ActionCounts
from starwright.operators.keys import get_max_key
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.warehouse import (
    ConcurrentModificationError,
    Snapshot,
    Transaction,
    Warehouse,
)

logger = logging.getLogger(__name__)

# Sentinel values for manual runs and errors caught by a load, and the maximum logged message length.
MANUAL_PACKAGE = "Manual"
MANUAL_PACKAGE_ID = -1
LOAD_ERROR_ID = 100000
MESSAGE_LENGTH = 1000

COUNT_COLUMNS = ("insert_count", "update_count", "delete_count")


class AuditLog(KeyedTable):
    """Audit log table. Each update stores only the columns it sets, preventing lost updates between concurrent jobs.

    Both rows and updates are append-only. The close-out job compacts them into one folder.
    """

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the audit rows with the latest value set for each column. Zero counts are returned as null."""
        base_df = snapshot.read(self.base)
        if keys_df is not None:
            base_df = base_df.join(keys_df, keys_df.columns, "left_semi")
        if not snapshot.folders(self.changes):
            return base_df
        update_columns = (*COUNT_COLUMNS, "end_time", "modified_datetime")
        order = F.struct("_revision", "modified_datetime")
        latest = named_struct(
            **{
                name: F.max_by(name, F.when(F.col(name).isNotNull(), order))
                for name in update_columns
            }
        )
        updates_df = (
            snapshot.read(self.changes).groupBy(*self.key).agg(latest.alias("_update"))
        )
        update = F.col("_update")
        normalized = {
            name: F.nullifzero(update[name]) if name in COUNT_COLUMNS else update[name]
            for name in update_columns
        }
        values = {
            name: F.when(update[name].isNull(), F.col(name)).otherwise(normalized[name])
            for name in update_columns
        }
        return (
            base_df.join(updates_df, self.key, "left")
            .withColumns(values)
            .select(*self.base.columns)
        )

    def update(
        self, transaction: Transaction, audit_id: int, at: datetime, **values: object
    ) -> None:
        """Update the given counts or end time of one audit row and set its modification timestamp."""
        metadata = {
            "etl_audit_id": audit_id,
            "modified_datetime": at,
            "_revision": transaction.version,
        }
        transaction.append_entry(self.changes, **metadata, **values)

    def fold(self, transaction: Transaction, df: DataFrame) -> None:
        """Compact the log, replacing the data the transaction read with `df`. Runs may open and close concurrently."""
        transaction.consolidate(self.base, df)
        transaction.consolidate(self.changes, None)


AUDIT = AuditLog(AUDIT_LOG, ["etl_audit_id"])

Load = Callable[[Transaction, datetime], ActionCounts]
"""A callable that writes its results to a transaction using the given load timestamp."""


@dataclass(frozen=True)
class Procedure:
    """A load and the name that identifies it in the logs and the registry."""

    name: str
    load: Load

    def run(
        self,
        warehouse: Warehouse,
        package: str,
        execution_guid: str | None = None,
        at: datetime | None = None,
    ) -> Run:
        """Run the load atomically.

        Without an `execution_guid` this is a manual run, which opens and closes its own audit row. With
        one, the caller owns that row and its end time, and only the counts are written to it. `at`
        overrides the current time, which makes a run reproducible.
        """
        run = Run(warehouse, self.name, package, at)
        if execution_guid is None:
            run.open()
        else:
            run.join(execution_guid)
        run.execute(self.load)
        return run


class Run:
    """One execution of a procedure. `counts` is None until the load commits."""

    def __init__(
        self,
        warehouse: Warehouse,
        procedure: str,
        package: str,
        at: datetime | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.procedure = procedure
        self.package = package
        self.execution_guid = "{" + str(uuid.uuid4()).upper() + "}"
        self.counts: ActionCounts | None = None
        self._clock = (lambda: at) if at else now
        self._started = self._clock()
        self.audit_id: int | None = None
        self._owns_entry = False

    def open(self, package_id: int | None = None) -> Run:
        """Commit a new audit row for the registry entry `package_id`, or for a manual run if it is omitted."""
        entry = {
            "packagename": MANUAL_PACKAGE if package_id is None else self.package,
            "package_id": MANUAL_PACKAGE_ID if package_id is None else package_id,
            "machinename": socket.gethostname(),
            "sproc_name": self.procedure,
            "userid": self.warehouse.spark.sparkContext.sparkUser(),
            "execution_guid": self.execution_guid,
            **dict.fromkeys(
                ("start_time", "created_datetime", "modified_datetime"), self._started
            ),
        }
        self.audit_id, self._owns_entry = (
            _append_log_entry(self.warehouse, AUDIT_LOG, entry),
            True,
        )
        return self

    def join(self, execution_guid: str) -> Run:
        """Attach to an audit row opened by the caller. If it does not exist, no counts are recorded."""
        self.execution_guid, self.audit_id = execution_guid, _find_audit_id(
            self.warehouse, execution_guid
        )
        return self

    def execute(self, load: Load) -> ActionCounts:
        """Run `load` in a transaction and commit its writes and row counts, unless an enabled rule is violated."""
        try:
            with self.warehouse.transaction() as transaction:
                counts = load(transaction, self._clock())
                enforce_rules(transaction)
                if self.audit_id is not None:
                    self._record(transaction, counts)
        except Exception as error:
            self._log(error)
            raise
        logger.info("%s %s published %s", self.procedure, self.execution_guid, counts)
        self.counts = counts
        return counts

    def _record(self, transaction: Transaction, counts: ActionCounts) -> None:
        ended_at = self._clock()
        AUDIT.update(
            transaction,
            self.audit_id,
            ended_at,
            insert_count=counts.inserted,
            update_count=counts.updated,
            delete_count=counts.deleted or None,
            end_time=ended_at if self._owns_entry else None,
        )

    def _log(self, error: Exception) -> None:
        failed_at = self._clock()
        spark_context = self.warehouse.spark.sparkContext
        object_name = self.procedure.rpartition(".")[2]
        entry = {
            "error_id": LOAD_ERROR_ID,
            "execution_guid": self.execution_guid,
            "seconds_ran": int(
                (
                    failed_at.replace(microsecond=0)
                    - self._started.replace(microsecond=0)
                ).total_seconds()
            ),
            "db_name": self.warehouse.root.rpartition("/")[2],
            "object_name": object_name,
            "application_name": spark_context.appName,
            "packagename": self.package,
            "user_name": spark_context.sparkUser(),
            "error_message": error_message(error, object_name),
            "server_name": socket.gethostname(),
            "spid": spark_context.applicationId,
            "logged_datetime": failed_at,
        }
        try:
            _append_log_entry(self.warehouse, ERROR_LOG, entry)
        except Exception as log_error:
            error.add_note(f"The error log could not be written either: {log_error}")


def make_table_load(
    table: Table, job: Callable[[Transaction, DataFrame], ActionCounts]
) -> Load:
    """Build a load that reads the full table and passes it to `job`."""
    return lambda transaction, at: job(transaction, transaction.read(table))


def close_run(warehouse: Warehouse, execution_guid: str) -> None:
    """Set the end time of a run. Intended for callers that opened the audit row and passed its GUID to a load."""
    audit_id = _find_audit_id(warehouse, execution_guid)
    ended_at = now()
    if audit_id is None:
        raise LookupError(f"the audit log has no run {execution_guid}")
    with warehouse.transaction() as transaction:
        AUDIT.update(transaction, audit_id, ended_at, end_time=ended_at)


def to_log_counts(counts: ActionCounts) -> dict[str, int | None]:
    """Convert insert and update counts to log column values, mapping zero to null."""
    return {
        "insert_count": counts.inserted or None,
        "update_count": counts.updated or None,
    }


def error_message(error: BaseException, procedure: str) -> str:
    """Format an exception in the error log's fixed format. Missing numeric fields default to -1."""
    frames = traceback.extract_tb(error.__traceback__)
    fields = {
        "Error": getattr(error, "errno", None) or -1,
        "Severity": -1,
        "State": -1,
        "Line": frames[-1].lineno if frames else -1,
        "Procedure": procedure,
        "MSG": f"{type(error).__name__}: {error}",
    }
    return " ".join(f"{label}: {value}" for label, value in fields.items())[
        :MESSAGE_LENGTH
    ]


def _find_audit_id(warehouse: Warehouse, execution_guid: str) -> int | None:
    audit_df = warehouse.read(AUDIT_LOG).filter(
        F.col("execution_guid") == execution_guid
    )
    return audit_df.agg(F.max("etl_audit_id")).first()[0]


def _append_log_entry(warehouse: Warehouse, log_table: Table, entry: dict) -> int:
    """Append a log row with the next id and return that id. Creates the audit and error logs if they are missing."""
    id_column = f"{log_table.name}_id"
    bookmark_key = f"last id of {log_table.path}"
    while True:
        transaction = warehouse.begin()
        transaction.create(AUDIT_LOG)
        transaction.create(ERROR_LOG)
        last_id = transaction.bookmarks.get(bookmark_key)
        if last_id is None:
            last_id = (
                get_max_key(transaction.read(log_table), id_column)
                if transaction.folders(log_table)
                else 0
            )
        transaction.bookmarks[bookmark_key] = last_id + 1
        transaction.append_entry(log_table, **entry, **{id_column: last_id + 1})
        try:
            warehouse.publish(transaction)
        except ConcurrentModificationError:
            continue  # A concurrent run claimed this id, so retry.
        return last_id + 1
