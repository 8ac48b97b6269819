"""Data quality checks for the dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import MONEY_TOTAL_TYPE, named_struct
from starwright.operators.constraints import (
    find_current_row_violations,
    find_interval_violations,
    find_orphans,
    repeated_keys,
    find_hash_mismatches,
)
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.lookup import VersionLookup
from starwright.operators.reconcile import reconcile
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT, TYPE1_HASH, TYPE2_HASH
from starwright.plans.ledger import (
    ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    FACT_ENTRY,
    LINE_KEY,
    conform_accounts,
    get_latest_accounts,
)
from starwright.plans.setup import read_table
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID, STG_ACCOUNT

ACCOUNT_RANGE_LENGTH = 8


def fact_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose account key is missing from the dimension."""
    lines = read_table(spark, data_dir, FACT_ENTRY).select(
        ENTRIES.key, ACCOUNTS.key, *LINE_KEY, "gl_string"
    )
    return find_orphans(lines, read_table(spark, data_dir, DIM_ACCOUNT), [ACCOUNTS.key])


def fact_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that do not reference the account version in effect at posting time."""
    fact = read_table(spark, data_dir, FACT_ENTRY)
    lines = fact.select(
        ENTRIES.key,
        "gl_string",
        "posted_datetime",
        F.col(ACCOUNTS.key).alias("stored_key"),
    )
    return (
        VersionLookup(read_table(spark, data_dir, DIM_ACCOUNT), ACCOUNTS)
        .as_of(lines, "posted_datetime")
        .filter("stored_key != account_key")
        .selectExpr(
            ENTRIES.key,
            "gl_string",
            "stored_key AS account_key",
            "account_key AS expected_account_key",
        )
    )


def fact_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines in the fact table and the overcounted amount for each."""
    values = F.struct(*ENTRIES.values)
    return repeated_keys(
        read_table(spark, data_dir, FACT_ENTRY),
        LINE_KEY,
        first_key=F.min(ENTRIES.key),
        excess_amount=(F.sum("amount") - F.min_by("amount", ENTRIES.key)).cast(
            MONEY_TOTAL_TYPE
        ),
        identical=F.min(values) == F.max(values),
    )


def dim_current_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that do not have exactly one current version."""
    return find_current_row_violations(
        read_table(spark, data_dir, DIM_ACCOUNT), ACCOUNTS
    )


def dim_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions with overlaps, gaps, empty intervals, incorrect flags or missed Type 1 updates."""
    return find_interval_violations(read_table(spark, data_dir, DIM_ACCOUNT), ACCOUNTS)


def stored_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tampering in the core layer by comparing stored hashes with recomputed ones."""
    account_mismatches, entry_mismatches = (
        find_hash_mismatches(read_table(spark, data_dir, spec.table), spec)
        for spec in (ACCOUNTS, ENTRIES)
    )
    return account_mismatches.union(entry_mismatches)


def hash_hidden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes that the load would miss because the stored hash already matches the source hash.

    The cause is `collision` if the stored values also produce that hash. Otherwise it is `stale_hash`, meaning
    the row was modified outside the load process.
    """
    latest_accounts = get_latest_accounts(read_table(spark, data_dir, ACCOUNT_FEED))
    source = latest_accounts.select("gl_string", F.struct("*").alias("source"))
    dimension = read_table(spark, data_dir, DIM_ACCOUNT)
    versions = dimension.select(
        ACCOUNTS.key, *ACCOUNTS.attributes, TYPE1_HASH, TYPE2_HASH, CURRENT
    )
    source_row = F.col("source")

    def build_finding(hash_column: str, should_compare: Column) -> Column:
        input_columns = ACCOUNTS.hashed[hash_column]
        has_changed = F.struct(*input_columns) != named_struct(
            **{name: source_row[name] for name in input_columns}
        )
        is_undetected = (
            should_compare
            & (F.col(hash_column) == source_row[hash_column])
            & has_changed
        )
        cause = F.when(
            ACCOUNTS.hashes()[hash_column] == F.col(hash_column), "collision"
        ).otherwise("stale_hash")
        return named_struct(
            hash_column=F.lit(hash_column), cause=F.when(is_undetected, cause)
        )

    findings = F.inline(
        F.array(
            build_finding(TYPE1_HASH, F.lit(True)),
            build_finding(TYPE2_HASH, F.col(CURRENT)),
        )
    )
    return (
        salted_join(versions, source, ["gl_string"])
        .select("*", findings)
        .filter(F.col("cause").isNotNull())
        .select(
            ACCOUNTS.key,
            "hash_column",
            "gl_string",
            source_row[CHANGE_ID].alias(CHANGE_ID),
            "cause",
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and hash totals between staging and the current dimension rows, per account range."""
    layers = {
        "staging": conform_accounts(read_table(spark, data_dir, STG_ACCOUNT)),
        "core": read_table(spark, data_dir, DIM_ACCOUNT).filter(
            F.col(CURRENT) & (F.col(ACCOUNTS.key) != UNKNOWN_KEY)
        ),
    }
    account_range = F.substring("gl_string", 1, ACCOUNT_RANGE_LENGTH)
    layers_with_range = {
        layer: df.withColumn("account_range", account_range)
        for layer, df in layers.items()
    }
    return reconcile(layers_with_range, list(ACCOUNTS.attributes), "account_range")
