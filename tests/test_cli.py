"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starwright.catalog import all_queries
from starwright.cli import main
from starwright.control.audit import AUDIT
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY
from starwright.plans.loads.schedule import FAILED, NOT_INSTALLED, add_load
from starwright.plans.marts.ledger import LEDGER_MONTHLY
from starwright.sources.schemas import REGION
from tests.support.frames import collect_sorted_tuples


@pytest.fixture
def command(spark, capsys, monkeypatch):
    monkeypatch.setattr("starwright.cli.build_session", lambda cores: spark)

    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_list_prints_all_query_names(command):
    assert [line.split()[0] for line in command("list").splitlines()] == list(
        all_queries()
    )


def test_manual_load_and_warehouse_query(spark, command, sample_dir, tmp_path):
    root = tmp_path / "warehouse"
    output = tmp_path / "actions"
    assert DIM_ACCOUNT.path in command("attach", root, sample_dir)
    assert "inserted" in command("load", "accounts", root)
    command("query", "dim_change_actions", root, "--output", output)
    assert spark.read.parquet(str(output)).isEmpty()
    command("close-out", root)
    assert AUDIT.changes.path in command("superseded", root, "--keep", 1)


def test_external_scheduler_can_open_and_close_run(
    spark, command, sample_dir, warehouse
):
    command("attach", warehouse.root, sample_dir)
    guid = command(
        "open-run", "stage-accounts", warehouse.root, "pkg_stg_account", 3
    ).strip()
    command("load", "stage-accounts", warehouse.root, "--execution-guid", guid)
    command("close-run", warehouse.root, guid)
    (run,) = (
        AUDIT.read(warehouse.snapshot())
        .filter(F.col("execution_guid") == guid)
        .collect()
    )
    assert (run.packagename, run.package_id) == ("pkg_stg_account", 3)
    assert run.update_count and run.start_time < run.end_time
    with pytest.raises(LookupError):
        command("close-run", warehouse.root, "{no such run}")


def test_sql_command_reads_masked_rows_and_closed_audit_entries(
    spark, command, sample_dir, warehouse, tmp_path
):
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("test-salt\n")
    command("attach", warehouse.root, sample_dir)
    command("mask", "entries", warehouse.root, tmp_path / "salt")
    statement = """
        SELECT insert_count = (SELECT count(*) FROM staging_stg_gl_entry_masked) AS agrees
        FROM admin_etl_audit WHERE sproc_name = 'ingest.mask_entries'
    """
    command("sql", warehouse.root, statement, "--output", tmp_path / "result")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (True,)
    ]


def test_cycle_exits_with_error_when_load_fails(command, sample_dir, tmp_path):
    mart = {
        "kind": "mart",
        "columns": {"regions": "int"},
        "query": "SELECT no_such_column FROM {region}",
    }
    project = tmp_path / "project.json"
    project.write_text(
        json.dumps(
            {"sources": {"region": REGION.columns}, "tables": {"mart_regions": mart}}
        )
    )
    command("attach", tmp_path / "warehouse", sample_dir, "--project", project)
    assert FAILED in command(
        "cycle", tmp_path / "warehouse", "night", "--project", project, exit_code=1
    )


def test_cycle_reports_loads_that_are_not_installed(command, warehouse):
    add_load(warehouse, {"sproc_name": "dbo.elsewhere"})
    assert NOT_INSTALLED in command("cycle", warehouse.root, "night", exit_code=3)


@pytest.mark.parametrize("job", ["refresh", "night"])
def test_pipeline_completes_despite_existing_data_quality_issues(
    command, sample_dir, warehouse, job
):
    command("attach", warehouse.root, sample_dir)
    assert command(job, warehouse.root, "2025-07-01").split()[-1] == f"{job}.serving"
    assert (
        warehouse.read(LEDGER_MONTHLY).agg(F.sum("line_count")).first()[0]
        == warehouse.read(FACT_ENTRY).count()
    )
