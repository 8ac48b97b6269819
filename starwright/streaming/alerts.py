"""Streaming jobs that generate alerts from the error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.registry import LOAD_ID
from starwright.functions.columns import or_default
from starwright.functions.times import moment, seconds, whole_seconds
from starwright.operators.actions import ActionCounts
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.operators.lookup import as_of_join
from starwright.operators.ordered import last_known, with_window_measures, previous
from starwright.operators.skew import salted_join
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG, REGISTRY
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize_and_measure
from starwright.storage.warehouse import Transaction
from starwright.streaming.runner import StreamJob

BURST_GAP_SECONDS = 600
BURST_ERRORS = 3
RUN_MATCH_SECONDS = 24 * 3600

ORIGIN_KEY = ["server_name", "object_name"]
GUID = "execution_guid"

SEEN_ERRORS = Table(
    "staging/errors_seen", **ERROR_LOG.types_of(*ORIGIN_KEY, GUID, "logged_datetime")
)
BURSTS = KeyedTable(
    Table(
        "serving/error_burst_alerts",
        server_name="string",
        object_name="string",
        first_logged="timestamp_ntz",
        last_logged="timestamp_ntz",
        errors="bigint",
        runs="bigint",
    ),
    [*ORIGIN_KEY, "first_logged"],
)

RUN_DETAILS = AUDIT_LOG.types_of("etl_audit_id", "sproc_name", "userid", "start_time")
ERROR_DETAILS = ERROR_LOG.types_of("etl_error_log_id", GUID, "logged_datetime")
SEEN_RUNS = Table(
    "staging/runs_seen", execution_guid="string", **RUN_DETAILS, package_id="bigint"
)
RUN_ALERTS = KeyedTable(
    Table("serving/failed_run_alerts", **ERROR_DETAILS, **RUN_DETAILS, owner="string"),
    ["etl_error_log_id"],
)


def find_bursts(errors: DataFrame) -> DataFrame:
    """Sessionize errors by origin with a maximum gap of ten minutes, and return sessions with at least three errors.

    Errors in the same ten-minute time bucket always share a session, so only the buckets need sorting.
    """
    errors = errors.withColumn(
        "slot", F.floor(whole_seconds("logged_datetime") / BURST_GAP_SECONDS)
    )
    logged_at = F.col("logged_datetime")
    buckets = errors.groupBy(*ORIGIN_KEY, "slot").agg(
        F.min(logged_at).alias("first"), F.max(logged_at).alias("last")
    )
    buckets = with_window_measures(
        buckets, ORIGIN_KEY, ["slot"], {"last_before": previous("last")}
    )
    is_burst_start = or_default(
        F.col("first") > F.col("last_before") + seconds(BURST_GAP_SECONDS), True
    )
    buckets = with_window_measures(
        buckets,
        ORIGIN_KEY,
        ["slot"],
        {"first_logged": last_known(F.when(is_burst_start, F.col("first")))},
    )
    bursts = (
        salted_join(errors, buckets, [*ORIGIN_KEY, "slot"])
        .groupBy(*BURSTS.key)
        .agg(
            F.max(logged_at).alias("last_logged"),
            F.count("*").alias("errors"),
            F.count_distinct(GUID).alias("runs"),
        )
    )
    return bursts.filter(F.col("errors") >= BURST_ERRORS)


def _fill_unknown_origins(errors: DataFrame) -> DataFrame:
    return SEEN_ERRORS.conform(errors.fillna(dict.fromkeys(ORIGIN_KEY, UNKNOWN_TEXT)))


def _update_bursts(transaction: Transaction, errors: DataFrame) -> ActionCounts:
    """Recompute bursts for each origin in the batch, starting from the earliest time its errors can affect.

    The lookback covers the longest session below the alert threshold and extends to the start of any alert that
    overlaps it. Alerts in the recomputed range count as deleted, and their replacements as inserted.
    """
    transaction.append(SEEN_ERRORS, errors)
    lookback = seconds((BURST_ERRORS - 1) * BURST_GAP_SECONDS)
    affected_origins = (
        transaction.written(SEEN_ERRORS)
        .groupBy(*ORIGIN_KEY)
        .agg((F.min("logged_datetime") - lookback).alias("since"))
    )
    overlapping = salted_join(
        BURSTS.read(transaction), affected_origins, ORIGIN_KEY
    ).filter(F.col("last_logged") >= F.col("since"))
    stale_alerts, stale_metrics = materialize_and_measure(
        overlapping, alerts=F.count("*")
    )
    cutoffs = (
        affected_origins.union(stale_alerts.select(*BURSTS.key))
        .groupBy(*ORIGIN_KEY)
        .agg(F.min("since").alias("since"))
    )
    cutoffs, cutoff_metrics = materialize_and_measure(cutoffs, since=F.min("since"))
    # A literal lower bound can be pushed down to the scan to skip older files.
    recent_errors = transaction.read(SEEN_ERRORS).filter(
        F.col("logged_datetime") >= moment(cutoff_metrics["since"])
    )
    candidate_errors = salted_join(recent_errors, cutoffs, ORIGIN_KEY).filter(
        "logged_datetime >= since"
    )
    bursts, burst_metrics = materialize_and_measure(
        find_bursts(candidate_errors), alerts=F.count("*")
    )
    BURSTS.upsert(
        transaction, bursts, removed=stale_alerts.join(bursts, BURSTS.key, "left_anti")
    )
    return ActionCounts(
        inserted=burst_metrics["alerts"], deleted=stale_metrics["alerts"]
    )


def _union_errors_and_runs(errors: DataFrame, runs: DataFrame) -> DataFrame:
    return errors.select(*ERROR_DETAILS).unionByName(
        SEEN_RUNS.conform(runs), allowMissingColumns=True
    )


def _update_run_alerts(transaction: Transaction, batch: DataFrame) -> ActionCounts:
    """Create an alert for each new error immediately, and backfill existing alerts with late-arriving runs.

    A stream-stream outer join would need a watermark, which delays unmatched errors and drops late rows.
    """
    is_run = F.col("etl_audit_id").isNotNull()
    transaction.append(SEEN_RUNS, batch.filter(is_run))
    existing_alerts = RUN_ALERTS.read(transaction).select(*ERROR_DETAILS)
    alerts_to_update = salted_join(
        existing_alerts,
        transaction.written(SEEN_RUNS).select(GUID).distinct(),
        [GUID],
        "left_semi",
    )
    errors, metrics = materialize_and_measure(
        batch.filter(~is_run)
        .select(*ERROR_DETAILS, F.lit(True).alias("is_new"))
        .unionByName(alerts_to_update, True),
        new=F.count("is_new"),
        all=F.count("*"),
        earliest_start=F.min("logged_datetime") - seconds(RUN_MATCH_SECONDS),
    )

    recent_runs = transaction.read(SEEN_RUNS).filter(
        F.col("start_time") >= moment(metrics["earliest_start"])
    )
    runs = salted_join(recent_runs, errors.select(GUID).distinct(), [GUID], "left_semi")
    run_starts = runs.selectExpr(
        GUID, "start_time AS _time", "etl_audit_id AS _rank", "struct(*) AS _found"
    )
    in_window = F.col("logged_datetime") <= F.col("_found.start_time") + seconds(
        RUN_MATCH_SECONDS
    )
    matched = as_of_join(errors, run_starts, [GUID], F.col("logged_datetime")).select(
        *ERROR_DETAILS,
        *(
            F.when(in_window, F.col("_found")[name]).alias(name)
            for name in (*RUN_DETAILS, "package_id")
        ),
    )
    owners = transaction.read(REGISTRY).select(
        F.col(LOAD_ID).alias("package_id"), "owner"
    )
    RUN_ALERTS.upsert(
        transaction,
        salted_join(matched, owners, ["package_id"], "left").fillna(
            {"owner": UNKNOWN_TEXT}
        ),
    )
    return ActionCounts(
        inserted=metrics["new"], updated=metrics["all"] - metrics["new"]
    )


ALERT_ON_BURSTS = StreamJob(
    "error_bursts",
    [ERROR_LOG],
    _update_bursts,
    _fill_unknown_origins,
    memory=[SEEN_ERRORS],
)
ALERT_ON_FAILED_RUNS = StreamJob(
    "failed_run_alerts",
    [ERROR_LOG, AUDIT_LOG],
    _update_run_alerts,
    _union_errors_and_runs,
    memory=[SEEN_RUNS],
)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of errors from the same procedure and server."""
    return BURSTS.read(ALERT_ON_BURSTS.trial(spark, data_dir))


def stream_failed_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per error, enriched with its run, user and owner regardless of which log is read first."""
    return RUN_ALERTS.read(ALERT_ON_FAILED_RUNS.trial(spark, data_dir, REGISTRY)).drop(
        GUID, "logged_datetime"
    )
