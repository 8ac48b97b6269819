"""Reports on the runs in the audit log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT, MANUAL_PACKAGE, Run
from starwright.control.registry import LOAD_ID
from starwright.functions.columns import (
    first_matching_label,
    matching_labels,
    or_default,
    named_struct,
)
from starwright.functions.times import moment, seconds_between
from starwright.operators.actions import (
    ACTION_COLUMN,
    UPDATE,
    ActionCounts,
    count_actions,
)
from starwright.operators.ordered import (
    max_before,
    with_window_measures,
    sum_before,
    trailing,
)
from starwright.operators.skew import salted_join
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.setup import read_table, create_sandbox_warehouse
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG, REGISTRY
from starwright.storage.warehouse import Transaction, Warehouse

# Partition key (one procedure on one server) and sort order for its runs.
WORKER_KEY = ["sproc_name", "machinename"]
RUN_ORDER = ["start_time", "etl_audit_id"]

PERCENTILES = (50, 95, 99)
PERCENTILE_ACCURACY = 1000


def with_error_counts(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Add each run's `error_rows` count and a `failed` flag that is true if it logged any error."""
    error_counts = errors.groupBy("execution_guid").agg(
        F.count("*").alias("error_rows")
    )
    joined = salted_join(runs, error_counts, ["execution_guid"], "left")
    return joined.withColumns(
        {
            "error_rows": or_default("error_rows", 0),
            "failed": F.col("error_rows").isNotNull(),
        }
    )


def read_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `execution_guid` and the given columns from the audit log, then apply `with_error_counts`."""
    runs = read_table(spark, data_dir, AUDIT_LOG).select("execution_guid", *columns)
    return with_error_counts(runs, read_table(spark, data_dir, ERROR_LOG))


def run_duration_seconds() -> Column:
    """Return a run's duration in seconds."""
    return seconds_between("start_time", "end_time")


def rows_written() -> Column:
    """Return the number of rows a run inserted or updated."""
    return or_default("insert_count", 0) + or_default("update_count", 0)


def has_counts() -> Column:
    """Return whether a run recorded an insert or update count."""
    return F.coalesce("insert_count", "update_count").isNotNull()


def close_out_audit(warehouse: Warehouse, at: datetime | None = None) -> Run:
    """Backfill the error count, duration and status of all other runs.

    Loads do not write these columns themselves. Existing values are preserved.
    """
    run = Run(warehouse, "admin.close_out_audit", "pkg_audit", at).open()
    run.execute(partial(_finalize_audit_runs, own_id=run.audit_id))
    return run


def _finalize_audit_runs(
    transaction: Transaction, at: datetime, own_id: int
) -> ActionCounts:
    derived = {
        "error_count": F.col("error_rows"),
        "duration_seconds": run_duration_seconds(),
        "status": first_matching_label(
            {"Failed": F.col("failed"), "Open": F.col("end_time").isNull()}, "Succeeded"
        ),
    }
    backfilled = {
        name: F.coalesce(name, F.when(F.col("etl_audit_id") != own_id, value))
        for name, value in derived.items()
    }
    is_changed = named_struct(**backfilled) != F.struct(*backfilled)
    change_metadata = {
        "modified_datetime": F.when(is_changed, moment(at)).otherwise(
            F.col("modified_datetime")
        ),
        ACTION_COLUMN: F.when(is_changed, UPDATE),
    }
    runs = with_error_counts(AUDIT.read(transaction), transaction.read(ERROR_LOG))
    return count_actions(
        runs.withColumns(backfilled | change_metadata), partial(AUDIT.fold, transaction)
    )


def audit_close_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's error count, duration and status after closing out the audit log."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    close_out_id = close_out_audit(warehouse, LOAD_TIME).audit_id
    runs = AUDIT.read(warehouse.snapshot()).filter(
        F.col("etl_audit_id") != close_out_id
    )
    return runs.select(
        "etl_audit_id", "error_count", "duration_seconds", "status", "modified_datetime"
    )


def audit_missing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log integrity issues: unclosed runs, missing counts, negative durations and orphaned errors."""
    runs = read_runs(
        spark,
        data_dir,
        *RUN_ORDER,
        "packagename",
        "end_time",
        "insert_count",
        "update_count",
    )
    is_open = F.col("end_time").isNull()
    failed = F.col("failed")
    checks = {
        "failed_open": is_open & failed,
        "never_closed": is_open & ~failed,
        "no_counts": ~is_open & ~failed & ~has_counts(),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
    }
    finding = F.explode(matching_labels(checks))
    shared_cols = ["execution_guid", "packagename"]
    run_findings = runs.select(finding, "etl_audit_id", *shared_cols, "start_time")

    errors = read_table(spark, data_dir, ERROR_LOG).select(
        "etl_error_log_id", *shared_cols, "logged_datetime"
    )
    run_guids = (
        read_table(spark, data_dir, AUDIT_LOG).select("execution_guid").distinct()
    )
    orphaned_errors = salted_join(errors, run_guids, ["execution_guid"], "left_anti")
    error_findings = orphaned_errors.select(F.lit("error_without_run"), *errors.columns)
    return run_findings.union(error_findings).toDF(
        "finding", "log_id", "execution_guid", "packagename", "seen_at"
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while the same procedure was still running on the same server.

    Uses a sweep line (a running sum of +1 per start and -1 per end) to avoid a self-join.
    """
    runs = read_table(spark, data_dir, AUDIT_LOG).filter(
        F.col("end_time") > F.col("start_time")
    )
    deltas = F.array(
        named_struct(at="start_time", step=F.lit(1)),
        named_struct(at="end_time", step=F.lit(-1)),
    )
    events = runs.select(*WORKER_KEY, "etl_audit_id", "end_time", F.inline(deltas))
    measures = {"running": sum_before("step"), "busy_until": max_before("end_time")}
    return (
        with_window_measures(
            events, WORKER_KEY, ["at", "step", "etl_audit_id"], measures
        )
        .filter((F.col("step") == 1) & (F.col("running") > 0))
        .select("etl_audit_id", *WORKER_KEY, F.col("at").alias("start_time"), *measures)
    )


def load_volume_outliers(
    spark: SparkSession, data_dir: str, lookback_runs: int = 9, factor: int = 10
) -> DataFrame:
    """Find runs that wrote over `factor` times more or fewer rows than the median of the prior `lookback_runs` runs."""
    runs_with_counts = read_table(spark, data_dir, AUDIT_LOG).filter(has_counts())
    runs = runs_with_counts.select(
        *WORKER_KEY, *RUN_ORDER, rows_written().alias("row_count")
    )
    with_history = with_window_measures(
        runs, WORKER_KEY, RUN_ORDER, {"recent": trailing("row_count", lookback_runs)}
    )
    with_full_history = with_history.filter(F.size("recent") == lookback_runs)
    row_count = F.col("row_count")
    median_rows = F.col("usual_rows")
    direction = first_matching_label(
        {
            "low": row_count * factor < median_rows,
            "high": row_count > median_rows * factor,
        }
    )
    return (
        with_full_history.withColumn(
            "usual_rows", F.get(F.sort_array("recent"), lookback_runs // 2)
        )
        .select(
            "etl_audit_id",
            "sproc_name",
            row_count,
            median_rows,
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages (consecutive failed runs) and the time until a successful run ended each one."""
    failed = F.col("failed")
    runs = read_runs(spark, data_dir, *WORKER_KEY, *RUN_ORDER, "end_time").filter(
        failed | F.col("end_time").isNotNull()
    )
    # Gaps and islands: consecutive failures and the success that ends them share the same count of prior successes.
    measures = {"streak": sum_before((~failed).cast("int"))}
    audit = read_table(spark, data_dir, AUDIT_LOG)
    with_streak_ids = with_window_measures(
        runs.drop("execution_guid"), WORKER_KEY, RUN_ORDER, measures, probe=audit
    )
    streaks = with_streak_ids.groupBy(*WORKER_KEY, "streak").agg(
        F.min(F.struct(*RUN_ORDER)).alias("first"),
        F.count_if(failed).alias("failed_runs"),
        F.sum("error_rows").alias("error_rows"),
        F.max(F.when(~failed, F.col("end_time"))).alias("recovered"),
    )
    return streaks.filter(F.col("failed_runs") > 0).select(
        F.col("first.etl_audit_id").alias("first_audit_id"),
        *WORKER_KEY,
        F.col("first.start_time").alias("began"),
        "failed_runs",
        "error_rows",
        "recovered",
        seconds_between("first.start_time", "recovered").alias("outage_seconds"),
    )


def run_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run activity per user and flag accounts shared across multiple teams' loads."""
    group_cols = ["userid", *WORKER_KEY, "package_id"]
    runs = read_runs(
        spark,
        data_dir,
        *group_cols,
        "packagename",
        "start_time",
        "insert_count",
        "update_count",
    )
    aggregates = {
        "runs": F.count("*"),
        "manual_runs": F.count_if(F.col("packagename") == MANUAL_PACKAGE),
        "failed_runs": F.count_if("failed"),
        "rows_written": F.sum(rows_written()),
        "first_start": F.min("start_time"),
        "last_start": F.max("start_time"),
    }
    pre_aggregated = runs.groupBy(*group_cols).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    owners = read_table(spark, data_dir, REGISTRY).select(
        F.col(LOAD_ID).alias("package_id"), "owner"
    )
    users = (
        pre_aggregated.join(owners, "package_id", "left")
        .groupBy("userid")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("runs", "manual_runs", "failed_runs")
            ),
            F.count_distinct("sproc_name").alias("procedures"),
            F.count_distinct("machinename").alias("machines"),
            F.sum("rows_written").alias("rows_written"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.count_distinct("owner").alias("owners"),
        )
    )
    return users.withColumn("shared", F.col("owners") > 1)


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration percentiles per procedure (0.1% rank error) as a basis for SLAs."""
    runs = (
        read_table(spark, data_dir, AUDIT_LOG)
        .filter("end_time >= start_time")
        .withColumn("seconds", run_duration_seconds())
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summary = runs.groupBy("sproc_name").agg(
        F.count("*").alias("runs"),
        F.max("seconds").alias("max_seconds"),
        F.percentile_approx("seconds", quantiles, PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_cols = {
        f"p{percentile}_seconds": F.col("estimates")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("estimates")
