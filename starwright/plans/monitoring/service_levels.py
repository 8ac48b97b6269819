"""SLA and freshness reports for registered loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.registry import LOAD_ID, get_active_loads
from starwright.functions.columns import or_default, named_struct
from starwright.functions.times import day_of, moment, seconds_between
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.operators.skew import salted_join
from starwright.plans.ledger import DAY_END
from starwright.plans.monitoring.runs import read_runs
from starwright.plans.setup import read_table
from starwright.sources.schemas import AUDIT_LOG, REGISTRY
from starwright.storage.scratch import materialize

STALE_AFTER_SECONDS = 24 * 3600


def _owner_or_unknown() -> Column:
    return or_default("owner", UNKNOWN_TEXT).alias("owner")


def sla_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime = DAY_END
) -> DataFrame:
    """Return runs that exceeded their load's SLA, with the load's owner. Open runs are measured up to `as_of`."""
    registry = get_active_loads(read_table(spark, data_dir, REGISTRY))
    loads = registry.select(
        F.col(LOAD_ID).alias("package_id"),
        "package_name",
        _owner_or_unknown(),
        "sla_seconds",
    )
    runs = read_table(spark, data_dir, AUDIT_LOG).select(
        "etl_audit_id",
        "package_id",
        seconds_between("start_time", F.coalesce("end_time", moment(as_of))).alias(
            "elapsed_seconds"
        ),
        F.col("end_time").isNull().alias("still_open"),
    )
    return (
        salted_join(runs, loads, ["package_id"])
        .withColumn("over_seconds", F.col("elapsed_seconds") - F.col("sla_seconds"))
        .filter("over_seconds > 0")
        .select(
            "etl_audit_id",
            "package_name",
            "owner",
            "sla_seconds",
            "elapsed_seconds",
            "over_seconds",
            "still_open",
        )
    )


def load_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DAY_END
) -> DataFrame:
    """Return the age of each active load's last success at `as_of` and the number of attempts since that success."""
    runs = read_runs(spark, data_dir, "sproc_name", "start_time", "end_time")
    succeeded = F.col("end_time").isNotNull() & ~F.col("failed")
    # Aggregate successful runs to one row per procedure; only failed and open runs need their start time.
    outcomes = runs.groupBy(
        "sproc_name", F.when(~succeeded, F.col("start_time")).alias("attempted")
    ).agg(
        F.max(F.when(succeeded, F.col("end_time"))).alias("last_success"),
        F.count("*").alias("runs"),
    )
    outcomes = materialize(outcomes)
    successes = outcomes.filter(F.col("attempted").isNull()).select(
        "sproc_name", "last_success"
    )
    attempts = outcomes.filter(F.col("attempted").isNotNull()).drop("last_success")
    attempts_since = (
        salted_join(attempts, successes, ["sproc_name"], "left")
        .filter(or_default(F.col("attempted") > F.col("last_success"), True))
        .groupBy("sproc_name")
        .agg(F.sum("runs").alias("attempts_since"))
    )
    loads = get_active_loads(read_table(spark, data_dir, REGISTRY))
    age = seconds_between("last_success", moment(as_of))
    return (
        loads.join(successes, "sproc_name", "left")
        .join(attempts_since, "sproc_name", "left")
        .select(
            LOAD_ID,
            "table_name",
            _owner_or_unknown(),
            "last_success",
            age.alias("age_seconds"),
            or_default(age > STALE_AFTER_SECONDS, True).alias("stale"),
            or_default("attempts_since", 0).alias("attempts_since"),
        )
    )


def load_idle_spans(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 4, 1),
    end_date: date = date(2025, 6, 30),
) -> DataFrame:
    """Find date ranges in which an active load has no audit entries, from `start_date` to `end_date` inclusive."""
    runs = read_table(spark, data_dir, AUDIT_LOG).select(
        "sproc_name", day_of("start_time").alias("day")
    )
    # Each procedure's collected set is bounded by the number of days in the period.
    active_days = F.collect_set("day").alias("busy_days")
    activity = (
        runs.filter(F.col("day").between(start_date, end_date))
        .groupBy("sproc_name")
        .agg(active_days)
    )
    sentinel_dates = F.lit(
        [start_date - timedelta(days=1), end_date + timedelta(days=1)]
    )
    loads = get_active_loads(read_table(spark, data_dir, REGISTRY)).join(
        activity, "sproc_name", "left"
    )
    loads = loads.withColumn(
        "bounds", F.sort_array(F.concat(or_default("busy_days", []), sentinel_dates))
    )
    gaps = F.transform(
        "bounds",
        lambda day, i: named_struct(
            first_date=F.date_add(day, 1),
            last_date=F.date_sub(F.get("bounds", i + 1), 1),
        ),
    )
    idle_days = F.datediff("last_date", "first_date") + 1
    spans = loads.select(LOAD_ID, "package_name", F.inline(gaps)).filter(idle_days > 0)
    return spans.select(
        LOAD_ID, "first_date", "last_date", idle_days.alias("days"), "package_name"
    )
