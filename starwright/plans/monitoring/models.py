"""Models that predict run duration and failure risk from historical runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import MANUAL_PACKAGE
from starwright.functions.columns import or_default
from starwright.functions.times import hour_start, moment
from starwright.operators.effects import (
    ADDITIVE,
    MULTIPLICATIVE,
    exact_sum,
    fit_effects,
)
from starwright.operators.skew import salted_join
from starwright.plans.monitoring.runs import (
    WORKER_KEY,
    read_runs,
    rows_written,
    run_duration_seconds,
)
from starwright.storage.scratch import materialize

SCORED_FROM = datetime(2025, 6, 1)

# Features in fitting order, each with its shrinkage weight: the sample size at which an effect is halved, in runs
# for duration and expected failures for risk. Repeating a feature refits it given the others.
DURATION_FEATURES = (
    ("sproc_name", 0.1),
    ("volume", 2),
    ("hour", 2),
    ("machinename", 2),
    ("sproc_name", 0.1),
)
RISK_FEATURES = (("sproc_name", 2), ("machinename", 15), ("hour", 30), ("by_hand", 10))


def expected_durations(runs: DataFrame, scored_from: datetime) -> DataFrame:
    """Predict `expected_seconds` for runs since `scored_from`, training on the `actual_seconds` of earlier runs.

    Log duration is modelled as a sum of procedure, server, hour-of-day and volume effects. Volume is
    relative to the procedure's typical row count.
    """
    is_training = F.col("start_time") < moment(scored_from)
    log_rows = F.log(F.nullif(rows_written(), F.lit(0)))
    runs = materialize(
        runs.withColumns({"size": log_rows, "hour": F.hour("start_time")})
    )
    mean_log_rows = F.try_divide(exact_sum("size"), F.count("size")).alias("usual_size")
    baselines = materialize(
        runs.filter(is_training).groupBy("sproc_name").agg(mean_log_rows)
    )
    # Bands are narrow near the typical volume, where most runs fall, and widen towards the tails.
    volume_band = (
        F.round(F.asinh(2 * (F.col("size") - F.col("usual_size"))) * 3)
        .cast("int")
        .cast("string")
    )
    features = salted_join(runs, baselines, ["sproc_name"], "left").withColumn(
        "volume", or_default(volume_band, "unknown")
    )

    training = features.filter(is_training).withColumn(
        "outcome", F.log1p("actual_seconds")
    )
    scored = fit_effects(training, DURATION_FEATURES, ADDITIVE).predict(
        features.filter(~is_training)
    )
    return scored.withColumn(
        "expected_seconds", F.greatest(F.expm1("prediction"), F.lit(0.0))
    )


def failure_risks(runs: DataFrame, scored_from: datetime) -> DataFrame:
    """Predict `risk` for runs since `scored_from`, training on the `failed` flag of earlier runs.

    The failure rate is modelled as a product of procedure, server, hour-of-day and manual-run effects. Runs
    with the same features within one clock hour form one observation, so a retry storm counts as one incident.
    """
    is_training = F.col("start_time") < moment(scored_from)
    is_manual = F.col("packagename") == MANUAL_PACKAGE
    runs = materialize(
        runs.withColumns({"hour": F.hour("start_time"), "by_hand": is_manual})
    )
    hourly_groups = runs.filter(is_training).groupBy(
        *dict(RISK_FEATURES), hour_start("start_time").alias("clock_hour")
    )
    model = fit_effects(
        hourly_groups.agg(_fraction_where("failed").alias("outcome")),
        RISK_FEATURES,
        MULTIPLICATIVE,
    )
    return model.predict(runs.filter(~is_training)).withColumn(
        "risk", 1 - F.exp(-F.col("prediction"))
    )


def _fraction_where(condition: str) -> Column:
    return F.count_if(condition) / F.count("*")


def run_duration_model(
    spark: SparkSession, data_dir: str, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Return actual and expected durations of recent successful runs, to distinguish slow runs from large ones."""
    runs = read_runs(
        spark,
        data_dir,
        "etl_audit_id",
        *WORKER_KEY,
        "start_time",
        "end_time",
        "insert_count",
        "update_count",
    )
    successful = runs.filter("NOT failed AND end_time >= start_time").withColumn(
        "actual_seconds", run_duration_seconds()
    )
    scored = expected_durations(successful.drop("execution_guid"), scored_from)
    return scored.select(
        "etl_audit_id", "sproc_name", "actual_seconds", "expected_seconds"
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Estimate each recent run's failure probability using only information available at its start."""
    runs = read_runs(
        spark, data_dir, "etl_audit_id", *WORKER_KEY, "packagename", "start_time"
    )
    scored = failure_risks(runs.drop("execution_guid"), scored_from)
    return scored.select("etl_audit_id", "sproc_name", "failed", "risk")
