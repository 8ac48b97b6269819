"""Governed exports of ledger lines, with filters, row limits and requester attribution."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.skew import salted_join
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY, LINE_KEY
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.table import Table
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction, Warehouse

# Upper bound on a request's row limit, because the exported rows are sorted in a single task.
MAX_EXPORT_ROWS = 1_000_000

EXPORT_ORDER = ["posted_datetime", "gl_entry_key"]

# Allowlist of exportable columns. None contains personal data.
LEDGER_EXPORT = Table(
    "exports/ledger_lines",
    gl_entry_key="bigint",
    position="int",
    journal_no="string",
    line_no="int",
    posted_datetime="timestamp_ntz",
    cost_center="int",
    amount="decimal(18,2)",
    requested_by="string",
    matched_rows="bigint",
    truncated="boolean",
)
EXPORT_LOG = Table(
    "admin/export_log",
    requested_by="string",
    account_type="string",
    posted_from="timestamp_ntz",
    posted_before="timestamp_ntz",
    row_limit="int",
    matched_rows="bigint",
    exported_rows="bigint",
    folder="string",
    exported_datetime="timestamp_ntz",
)


@dataclass(frozen=True)
class ExportRequest:
    """An export's requester, filters and row limit. Values are passed as literals, never interpolated into SQL."""

    requested_by: str
    account_type: str
    posted_from: datetime
    posted_before: datetime
    row_limit: int

    def check(self) -> None:
        """Raise ValueError if the requester is missing or the row limit is invalid."""
        if not (self.requested_by or "").strip():
            raise ValueError("an export needs a requester")
        if (
            not isinstance(self.row_limit, int)
            or not 0 < self.row_limit <= MAX_EXPORT_ROWS
        ):
            raise ValueError(f"an export needs a row limit from 1 to {MAX_EXPORT_ROWS}")


def export_lines(warehouse: Warehouse, request: ExportRequest) -> DataFrame:
    """Write matching lines to CSV, up to the row limit, and return them. Invalid requests are logged as failed runs."""
    target = LEDGER_EXPORT.at(f"{LEDGER_EXPORT.path}_{uuid.uuid4().hex}")
    Procedure(
        "serving.export_lines", partial(_export, request=request, target=target)
    ).run(warehouse, "pkg_export")
    return warehouse.read(target)


def _export(
    transaction: Transaction, at: datetime, request: ExportRequest, target: Table
) -> ActionCounts:
    """Write the CSV, its log entry and an audit copy of the exported rows (in `target`) in one transaction."""
    request.check()
    posted_at = F.col("posted_datetime")
    in_range = (posted_at >= moment(request.posted_from)) & (
        posted_at < moment(request.posted_before)
    )
    lines = (
        transaction.read(FACT_ENTRY)
        .filter(in_range)
        .select(*EXPORT_ORDER, *LINE_KEY, "account_key", "amount")
    )
    accounts = transaction.read(DIM_ACCOUNT).filter(
        F.col("account_type") == F.lit(request.account_type)
    )
    matched_df = salted_join(
        lines, accounts.select("account_key", "cost_center"), ["account_key"]
    )
    matched_rows = matched_df.count()
    audit_columns = {
        "requested_by": F.lit(request.requested_by),
        "matched_rows": F.lit(matched_rows),
        "truncated": F.lit(matched_rows > request.row_limit),
    }
    limited_df = materialize(
        matched_df.orderBy(*EXPORT_ORDER)
        .limit(request.row_limit)
        .withColumns(audit_columns)
    )
    row_number = F.row_number().over(
        Window.partitionBy("requested_by").orderBy(*EXPORT_ORDER)
    )
    exported_rows = transaction.replace(
        target, limited_df.withColumn("position", row_number)
    )

    csv_table = target.at(f"{target.path}_csv")
    transaction.replace(
        csv_table, transaction.read(target), "csv", header="true", escape='"'
    )
    (folder,) = transaction.folders(csv_table)
    log_fields = dict(
        matched_rows=matched_rows,
        exported_rows=exported_rows,
        folder=folder,
        exported_datetime=at,
    )
    transaction.append_entry(EXPORT_LOG, **asdict(request), **log_fields)
    return ActionCounts(inserted=exported_rows)


EXPENSES_OF_2024 = ExportRequest(
    "analyst_07", "Expense", datetime(2024, 1, 1), datetime(2025, 1, 1), 500
)


def governed_export(
    spark: SparkSession, data_dir: str, request: ExportRequest = EXPENSES_OF_2024
) -> DataFrame:
    """Run a filtered, row-limited export and return its ledger lines, each tagged with the requester."""
    return export_lines(create_sandbox_warehouse(spark, data_dir), request)
