"""Pre-load data quality checks for landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null, sum_money, or_default
from starwright.functions.times import day_of
from starwright.operators.constraints import (
    count_column_violations,
    filter_to_duplicate_keys,
)
from starwright.operators.reconcile import profile
from starwright.plans.ledger import (
    FACT_ENTRY,
    LINE_KEY,
    LINE_VALUES,
    REQUIRED_LINE_COLUMNS,
    get_latest_lines,
)
from starwright.plans.setup import read_table
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    CHANGE_ID,
    ENTRY_FEED,
    EXTRACT_COLUMNS,
    LANDED,
)
from starwright.sources.table import Table

TARGET_TEXT_LENGTH = 255


def merge_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines in the feed that would make a merge fail or insert duplicates."""
    keyed_lines = read_table(spark, data_dir, ENTRY_FEED).filter(all_not_null(LINE_KEY))
    duplicates = filter_to_duplicate_keys(
        keyed_lines.select(*LINE_KEY, *LINE_VALUES, CHANGE_ID), LINE_KEY
    )
    changes = duplicates.groupBy(*duplicates.columns).agg(F.count("*").alias("copies"))
    line_stats = changes.groupBy(*LINE_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("change_count"),
        F.count_distinct(F.struct(*LINE_VALUES)).alias("value_count"),
        F.max(CHANGE_ID).alias("latest_record_id"),
    )
    target_keys = (
        read_table(spark, data_dir, FACT_ENTRY)
        .select(*LINE_KEY)
        .distinct()
        .withColumn("in_target", F.lit(True))
    )
    return (
        line_stats.filter(F.col("row_count") > 1)
        .join(target_keys, LINE_KEY, "left")
        .fillna({"in_target": False})
    )


def landing_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each landed column that would violate the target's not-null and length constraints."""

    def check_feed(feed: Table) -> DataFrame:
        payload_columns = [name for name in feed.columns if name not in EXTRACT_COLUMNS]
        violations = count_column_violations(
            read_table(spark, data_dir, feed),
            payload_columns,
            CHANGE_ID,
            TARGET_TEXT_LENGTH,
        )
        return violations.select(F.lit(feed.name).alias("table_name"), "*")

    return check_feed(ENTRY_FEED).union(check_feed(ACCOUNT_FEED))


def ledger_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows per landing date by outcome: duplicate, rejected, superseded or kept."""
    feed = read_table(spark, data_dir, ENTRY_FEED).withColumn(
        "landed_date", day_of(LANDED)
    )
    is_valid = all_not_null(REQUIRED_LINE_COLUMNS).alias("usable")
    changes = feed.groupBy(CHANGE_ID, "landed_date", is_valid).agg(
        F.count("*").alias("copies")
    )
    latest_lines = get_latest_lines(feed, ["landed_date", "amount"]).select(
        "landed_date", "amount"
    )
    return (
        changes.unionByName(latest_lines, allowMissingColumns=True)
        .groupBy("landed_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            or_default(F.sum(F.col("copies") - 1), 0).alias("repeated_rows"),
            F.count_if(~F.col("usable")).alias("rejected_rows"),
            (F.count_if("usable") - F.count("amount")).alias("superseded_rows"),
            F.count("amount").alias("kept_rows"),
            sum_money("amount").alias("kept_amount"),
        )
    )


def landing_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed ledger rows in a single scan to help size target columns and identify candidate keys."""
    return profile(read_table(spark, data_dir, ENTRY_FEED))
