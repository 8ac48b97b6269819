"""Look up account surrogate keys for landed ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null, first_matching_label, or_default
from starwright.operators.dedup import deduplicate_by_id
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.lookup import VersionLookup, lookup_current
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    normalize_account_number,
    normalize_line_account,
)
from starwright.plans.setup import read_table
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED


def account_key_lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current account version's key for each landed ledger row, defaulting to the unknown member."""
    landed_df = read_table(spark, data_dir, ENTRY_FEED).select(
        CHANGE_ID, normalize_line_account().alias("gl_string")
    )
    dimension_df = read_table(spark, data_dir, DIM_ACCOUNT)
    resolved_df = lookup_current(
        deduplicate_by_id(landed_df, CHANGE_ID), dimension_df, ACCOUNTS, probe=landed_df
    )
    return resolved_df.select(CHANGE_ID, "gl_string", "account_key", "matches")


def account_key_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed ledger row's account version as of its posting time, or the reason the lookup failed."""
    feed_df = read_table(spark, data_dir, ENTRY_FEED)
    landed_df = feed_df.select(
        CHANGE_ID, normalize_account_number().alias("gl_string"), "posted_datetime"
    )
    lookup = VersionLookup(
        read_table(spark, data_dir, DIM_ACCOUNT), ACCOUNTS, ["cost_center"]
    )
    valid_version_count = F.col("valid_versions")
    failure_conditions = {
        "no_input": ~all_not_null(["gl_string", "posted_datetime"]),
        "no_account": valid_version_count.isNull(),
        "no_version": valid_version_count == 0,
        "ambiguous": valid_version_count > 1,
    }
    return lookup.as_of(
        deduplicate_by_id(landed_df, CHANGE_ID), "posted_datetime", probe=landed_df
    ).select(
        CHANGE_ID,
        "account_key",
        or_default("cost_center", UNKNOWN_KEY).alias("cost_center"),
        first_matching_label(failure_conditions, otherwise="found").alias("outcome"),
    )
