"""The command line, which gives any scheduler one command per job. A failure gives a non-zero exit status."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from starwright.catalog import all_queries, create_views
from starwright.control.audit import MANUAL_PACKAGE, Run, close_run
from starwright.control.project import Project
from starwright.plans.ingest.api import LAND_RESPONSES, payee_staging
from starwright.plans.ingest.extracts import (
    ADVANCE_WATERMARKS,
    EXTRACT_ACCOUNTS,
    EXTRACT_ENTRIES,
    entry_masking,
)
from starwright.plans.ingest.files import (
    LAND_FILES,
    LOAD_BLOBS,
    LOAD_FILE_DROPS,
    SWEEP_RAW_FILES,
)
from starwright.plans.ledger import FACT_ENTRY
from starwright.plans.loads.accounts import (
    ADD_UNKNOWN_ACCOUNT,
    LOAD_ACCOUNTS,
    LOAD_STAGED_ACCOUNTS,
    MERGE_STAGING,
    OVERWRITE_ACCOUNTS,
    REBUILD_HISTORY,
)
from starwright.plans.loads.catch_up import catch_up
from starwright.plans.loads.enforcement import ENABLE_RULES, REPAIR_AND_ENABLE_RULES
from starwright.plans.loads.entries import LOAD_ENTRIES, LOAD_UNIQUE_ENTRIES
from starwright.plans.loads.migrations import COMPACT_ACCOUNTS
from starwright.plans.loads.nightly import run_night
from starwright.plans.loads.refresh import refresh
from starwright.plans.loads.repairs import (
    REKEY_ENTRIES,
    DEDUPLICATE_ENTRIES,
    REPAIR_ACCOUNTS,
)
from starwright.plans.loads.sales import LOAD_SALES_STAR
from starwright.plans.loads.schedule import (
    FAILED,
    LOOK_BACK,
    SUCCEEDED,
    build_ledger_loads,
    run_active_loads,
)
from starwright.plans.marts.ledger import PUBLISH_BALANCES, PUBLISH_LEDGER_MART
from starwright.plans.marts.sales import PUBLISH_REVENUE
from starwright.plans.monitoring.runs import close_out_audit
from starwright.plans.setup import INPUT_TABLES, attach
from starwright.session import build_session
from starwright.storage.loading import bucket_fact
from starwright.storage.warehouse import Warehouse
from starwright.streaming.accounts import ACCOUNT_HISTORY, STAGE_ACCOUNTS
from starwright.streaming.alerts import ALERT_ON_BURSTS, ALERT_ON_FAILED_RUNS
from starwright.streaming.entries import LEDGER_TOTALS, LOAD_FACT, MONITOR_FEED
from starwright.streaming.intake import LAND_PAGES, INGEST_FILES

PROCEDURES = {
    "extract-accounts": EXTRACT_ACCOUNTS,
    "extract-entries": EXTRACT_ENTRIES,
    "advance-marks": ADVANCE_WATERMARKS,
    "land-files": LAND_FILES,
    "file-drops": LOAD_FILE_DROPS,
    "blobs": LOAD_BLOBS,
    "sweep-raw-files": SWEEP_RAW_FILES,
    "land-responses": LAND_RESPONSES,
    "stage-accounts": MERGE_STAGING,
    "accounts": LOAD_ACCOUNTS,
    "accounts-type1": OVERWRITE_ACCOUNTS,
    "accounts-from-staging": LOAD_STAGED_ACCOUNTS,
    "account-history": REBUILD_HISTORY,
    "entries": LOAD_ENTRIES,
    "entries-strict": LOAD_UNIQUE_ENTRIES,
    "repair-accounts": REPAIR_ACCOUNTS,
    "rekey-entries": REKEY_ENTRIES,
    "deduplicate-entries": DEDUPLICATE_ENTRIES,
    "compact-accounts": COMPACT_ACCOUNTS,
    "unknown-account": ADD_UNKNOWN_ACCOUNT,
    "enable-rules": ENABLE_RULES,
    "repair-and-enable-rules": REPAIR_AND_ENABLE_RULES,
    "ledger-mart": PUBLISH_LEDGER_MART,
    "balances": PUBLISH_BALANCES,
    "sales-star": LOAD_SALES_STAR,
    "revenue-mart": PUBLISH_REVENUE,
}
SALTED_PROCEDURES = {"entries": entry_masking, "payees": payee_staging}
STREAMS = {
    job.name: job
    for job in (
        STAGE_ACCOUNTS,
        ACCOUNT_HISTORY,
        LOAD_FACT,
        LEDGER_TOTALS,
        MONITOR_FEED,
        INGEST_FILES,
        LAND_PAGES,
        ALERT_ON_BURSTS,
        ALERT_ON_FAILED_RUNS,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on delivered tables or on a warehouse, changing neither."""
    _write_or_show(
        all_queries()[options.name](build_session(options.local), options.data), options
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query on the published tables, which are named like core_fact_gl_entry."""
    snapshot = _open_warehouse(options).snapshot()
    create_views(snapshot)
    _write_or_show(snapshot.spark.sql(options.statement), options)


def _attach(options: argparse.Namespace) -> None:
    """Take over a folder of delivered tables, creating the warehouse if need be."""
    tables = (
        Project.from_file(options.project).sources if options.project else INPUT_TABLES
    )
    for table in attach(_open_warehouse(options), options.data, tables):
        print(table.path)


def _load(options: argparse.Namespace) -> None:
    """Run one audited load."""
    _print_run_summary(
        PROCEDURES[options.name].run(
            _open_warehouse(options), options.package, options.execution_guid
        )
    )


def _mask(options: argparse.Namespace) -> None:
    """Stage landed rows with tokens for their personal values. The salt is read from a file."""
    _print_run_summary(
        SALTED_PROCEDURES[options.name](_salt(options)).run(
            _open_warehouse(options), MANUAL_PACKAGE
        )
    )


def _open_run(options: argparse.Namespace) -> None:
    """Open an audit row for a scheduled load and print its execution guid."""
    run = Run(_open_warehouse(options), PROCEDURES[options.name].name, options.package)
    print(run.open(options.package_id).execution_guid)


def _close_run(options: argparse.Namespace) -> None:
    """Set the end time of an audit row that was opened with open-run."""
    close_run(_open_warehouse(options), options.guid)


def _cycle(options: argparse.Namespace) -> int:
    """Run the registry's active loads in order, or resume them. Exits with 1 if one fails, 3 if one cannot start."""
    warehouse = _open_warehouse(options)
    loads = build_ledger_loads(timedelta(days=options.look_back_days))
    if options.project:
        project = Project.from_file(options.project, _salt(options))
        project.register(warehouse)
        loads = project.loads
    report = run_active_loads(warehouse, options.label, loads)
    report.show(report.count(), truncate=False)
    statuses = {status for (status,) in report.select("status").distinct().collect()}
    return 1 if FAILED in statuses else 3 if statuses - {SUCCEEDED} else 0


def _night(options: argparse.Namespace) -> None:
    """Load a delivery of ledger changes into a warehouse that has a history, up to the mart, or resume that."""
    print(*run_night(_open_warehouse(options), options.label), sep="\n")


def _refresh(options: argparse.Namespace) -> None:
    """Take the landed ledger through the raw, staging, core and serving layers, or resume that."""
    print(*refresh(_open_warehouse(options), options.label), sep="\n")


def _catch_up(options: argparse.Namespace) -> None:
    """Apply the daily account batches that were missed."""
    print(*catch_up(_open_warehouse(options)), sep="\n")


def _close_out(options: argparse.Namespace) -> None:
    """Fill in the error counts, durations and statuses of the audit log."""
    close_out_audit(_open_warehouse(options))


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that it has not seen yet."""
    STREAMS[options.name].run(
        _open_warehouse(options), options.data, every=options.every
    )


def _bucket(options: argparse.Namespace) -> None:
    """Store the ledger fact in buckets, so that loads no longer shuffle it."""
    bucket_fact(_open_warehouse(options), FACT_ENTRY, options.count)


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that recent versions no longer use, for the storage system to expire."""
    print(*_open_warehouse(options).superseded_folders(options.keep), sep="\n")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.local), options.warehouse)


def _salt(options: argparse.Namespace) -> str | None:
    return (
        options.salt_file
        and Path(options.salt_file).read_text(encoding="utf-8").strip()
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _print_run_summary(run: Run) -> None:
    print(
        run.execution_guid,
        *(f"{action}={count}" for action, count in asdict(run.counts).items()),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwright", description="Dimensional warehouse jobs on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *positional: str, names: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add(_list)
    for subparser in (
        add(_query, "data", names=all_queries()),
        add(_sql, "warehouse", "statement"),
    ):
        subparser.add_argument(
            "--output", help="a new folder for all the rows, as Parquet"
        )
    for subparser in (
        add(_attach, "warehouse", "data"),
        cycle := add(_cycle, "warehouse", "label"),
    ):
        subparser.add_argument("--project", help="a JSON declaration of other tables")
    cycle.add_argument(
        "--salt-file", help="holds the salt for the project's personal columns"
    )
    cycle.add_argument(
        "--look-back-days",
        type=float,
        default=LOOK_BACK.days,
        help="how late a change may land",
    )
    load = add(_load, "warehouse", names=PROCEDURES)
    load.add_argument(
        "--package", default=MANUAL_PACKAGE, help="the caller's name for the error log"
    )
    load.add_argument(
        "--execution-guid", help="the audit row that the caller has opened"
    )
    add(_mask, "warehouse", "salt_file", names=SALTED_PROCEDURES)
    add(_open_run, "warehouse", "package", names=PROCEDURES).add_argument(
        "package_id", type=int
    )
    add(_close_run, "warehouse", "guid")
    add(_refresh, "warehouse", "label")
    add(_night, "warehouse", "label")
    add(_catch_up, "warehouse")
    add(_close_out, "warehouse")
    add(_stream, "warehouse", "data", names=STREAMS).add_argument(
        "--every", help="keep running, as in '1 minute'"
    )
    add(_bucket, "warehouse").add_argument("count", type=int)
    add(_superseded, "warehouse").add_argument(
        "--keep", type=int, default=100, help="how many versions are recent"
    )
    return parser
