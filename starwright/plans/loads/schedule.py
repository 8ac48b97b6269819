"""Orchestration of registered loads. Timing and retries are left to the calling scheduler."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Load, Procedure, Run, to_log_counts
from starwright.control.registry import (
    LOAD_ID,
    get_active_loads,
    register_loads,
    resolve_run_order,
)
from starwright.operators.actions import ActionCounts
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.plans.ingest.extracts import build_extract_procedure
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.loads.accounts import (
    LOAD_STAGED_ACCOUNTS,
    MERGE_STAGING,
    stage_accounts,
)
from starwright.plans.loads.entries import LOAD_ENTRIES, load_feed
from starwright.plans.loads.refresh import STAGING
from starwright.plans.marts.ledger import REFRESH_LEDGER_MART
from starwright.plans.setup import raw_table_for, read_table, create_sandbox_warehouse
from starwright.sources.schemas import ACCOUNT_FEED, ENTRY_FEED, REGISTRY
from starwright.sources.table import Table
from starwright.storage.scratch import scratch_scope
from starwright.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
BLOCKED = "blocked"
NOT_INSTALLED = "not_installed"

# Late-arriving changes up to this far behind the high-water mark are loaded; older ones are quarantined.
LOOK_BACK = timedelta(days=31)

CYCLE_REPORT = Table(
    "admin/cycle_report",
    cycle="string",
    etl_config_id="bigint",
    package_name="string",
    sproc_name="string",
    wave="int",
    status="string",
    execution_guid="string",
    insert_count="bigint",
    update_count="bigint",
    detail="string",
)
PAYEE_LOAD = {
    "package_name": "pkg_dim_payee",
    "table_type": "type1_dim",
    "db_name": "dw",
    "schm_name": "dbo",
    "table_name": "dim_payee",
    "sproc_name": "dbo.usp_load_dim_payee",
}


def _stage_extracted_accounts(transaction: Transaction, at: datetime) -> ActionCounts:
    return stage_accounts(
        transaction, transaction.take_unread(raw_table_for(ACCOUNT_FEED), STAGING)
    )


def _load_extracted_entries(transaction: Transaction, at: datetime) -> ActionCounts:
    return load_feed(
        transaction, transaction.take_unread(raw_table_for(ENTRY_FEED), STAGING), at
    )


def build_ledger_loads(look_back: timedelta = LOOK_BACK) -> dict[str, Load]:
    """Map registry procedure names to load functions. Each load reads the output of its upstream load."""
    extracts = (
        build_extract_procedure(feed, look_back) for feed in (ACCOUNT_FEED, ENTRY_FEED)
    )
    return {
        **{
            procedure.name: procedure.load
            for procedure in (*extracts, LOAD_STAGED_ACCOUNTS, REFRESH_LEDGER_MART)
        },
        MERGE_STAGING.name: _stage_extracted_accounts,
        LOAD_ENTRIES.name: _load_extracted_entries,
    }


LEDGER_LOADS = build_ledger_loads()


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one registered load in a cycle."""

    status: str
    execution_guid: str | None = None
    counts: ActionCounts = ActionCounts()
    detail: str | None = None


def run_active_loads(
    warehouse: Warehouse,
    cycle: str,
    loads: Mapping[str, Load] = LEDGER_LOADS,
    at: datetime | None = None,
) -> DataFrame:
    """Run every active load once for `cycle` (e.g. a date) in dependency order and return a status row for each.

    A load is `blocked` by a circular dependency, `not_installed` if `loads` has no implementation of its procedure,
    and `skipped` if an upstream load did not succeed. A failure is logged and affects only downstream loads.
    Rerunning the same cycle does not repeat loads that already succeeded.
    """
    with scratch_scope():
        plan = resolve_run_order(warehouse.read(REGISTRY)).orderBy(
            F.asc_nulls_last("wave"), LOAD_ID
        )
        tasks = plan.select(
            LOAD_ID, "package_name", "sproc_name", "wave", "prerequisites"
        ).collect()

    outcomes: dict[int, LoadOutcome] = {}
    for task in tasks:
        if task.wave is None:
            outcome = LoadOutcome(
                BLOCKED, detail="is on a dependency cycle or waits for one"
            )
        elif task.sproc_name not in loads:
            outcome = LoadOutcome(
                NOT_INSTALLED, detail="no code is given for this procedure"
            )
        elif unmet_deps := [
            load_id
            for load_id in task.prerequisites
            if outcomes[load_id].status != SUCCEEDED
        ]:
            outcome = LoadOutcome(
                SKIPPED, detail=f"waits for load {', '.join(map(str, unmet_deps))}"
            )
        else:
            outcome = _run_once(warehouse, task, loads[task.sproc_name], cycle, at)
        outcomes[task[LOAD_ID]] = outcome

    report_rows = [
        {"cycle": cycle, **_build_report_row(task, outcomes[task[LOAD_ID]])}
        for task in tasks
    ]
    with warehouse.transaction() as transaction:
        transaction.append(
            CYCLE_REPORT, CYCLE_REPORT.rows(warehouse.spark, report_rows)
        )
    return transaction.written(CYCLE_REPORT)


def _run_once(
    warehouse: Warehouse, task: Row, load: Load, cycle: str, at: datetime | None
) -> LoadOutcome:
    bookmark_key = f"last cycle of load {task[LOAD_ID]}"
    last_success = warehouse.snapshot().bookmarks.get(bookmark_key)
    if last_success and last_success["cycle"] == cycle:
        return LoadOutcome(
            SUCCEEDED, last_success["run"], ActionCounts(**last_success["counts"])
        )
    run = Run(warehouse, task.sproc_name, task.package_name or UNKNOWN_TEXT, at).open(
        task[LOAD_ID]
    )

    def load_and_bookmark(
        transaction: Transaction, load_time: datetime
    ) -> ActionCounts:
        counts = load(transaction, load_time)
        transaction.bookmarks[bookmark_key] = {
            "cycle": cycle,
            "run": run.execution_guid,
            "counts": asdict(counts),
        }
        return counts

    try:
        return LoadOutcome(
            SUCCEEDED, run.execution_guid, run.execute(load_and_bookmark)
        )
    except Exception as error:
        logger.exception("load %s (%s) failed", task[LOAD_ID], task.sproc_name)
        return LoadOutcome(
            FAILED,
            run.execution_guid,
            detail=f"{type(error).__name__}; see the error log",
        )


def _build_report_row(task: Row, outcome: LoadOutcome) -> dict:
    return {
        **{
            name: task[name] for name in (LOAD_ID, "package_name", "sproc_name", "wave")
        },
        "status": outcome.status,
        "execution_guid": outcome.execution_guid,
        **to_log_counts(outcome.counts),
        "detail": outcome.detail,
    }


def add_load(warehouse: Warehouse, entry: Mapping[str, object]) -> None:
    """Register a load in an audited run. `entry` maps registry columns to their values."""

    def register(transaction: Transaction, at: datetime) -> ActionCounts:
        register_loads(transaction, [entry])
        return ActionCounts(inserted=1)

    Procedure("admin.register_load", register).run(warehouse, "pkg_registry")


def registry_run_active_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all active registered loads in dependency order and return the outcome of each."""
    return run_active_loads(
        create_sandbox_warehouse(spark, data_dir),
        LOAD_TIME.date().isoformat(),
        at=LOAD_TIME,
    )


def registry_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scheduler-agnostic task list: waves of loads that can run in parallel, with blocked loads flagged."""
    plan = resolve_run_order(read_table(spark, data_dir, REGISTRY))
    return plan.select(
        LOAD_ID,
        "package_name",
        F.size("prerequisites").alias("waits_for"),
        "wave",
        "blocked",
    )


def registry_add_load(
    spark: SparkSession, data_dir: str, entry: Mapping[str, object] = PAYEE_LOAD
) -> DataFrame:
    """Register a load (the payee dimension by default) and return the active loads."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    add_load(warehouse, entry)
    return get_active_loads(warehouse.read(REGISTRY)).drop(
        "is_active", "owner", "sla_seconds", "depends_on"
    )
