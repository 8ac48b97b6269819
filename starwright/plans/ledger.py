"""The ledger's star schema and the rules that conform source rows to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null, or_default
from starwright.functions.text import replace_text
from starwright.functions.times import format_timestamp
from starwright.operators.dedup import get_earliest_records, get_latest_records
from starwright.operators.dimension import with_defaults
from starwright.operators.specs import END, NK_HASH, DimensionSpec, FactSpec
from starwright.sources.schemas import CHANGE_ID

# The built-in queries read the warehouse as of this midnight and use a load timestamp two hours later.
DAY_END = datetime(2025, 7, 1)
LOAD_TIME = datetime(2025, 7, 1, 2)
LAST_WEEK = DAY_END - timedelta(days=7)

# Placeholder for null strings in fact tables. Dimensions use the lowercase form.
MISSING_PLACEHOLDER = "UNKNOWN"

ACCOUNTS = DimensionSpec(
    name="dim_chart_of_accounts",
    key="account_key",
    natural_key={"gl_string": "string"},
    type1={"account_name": "string", "owner_email": "string"},
    type2={"account_type": "string", "cost_center": "int"},
    reserves_unknown_key=True,
)
# The same dimension, for jobs that treat the account number 'unknown' as a regular account.
ALL_ACCOUNTS = replace(ACCOUNTS, reserves_unknown_key=False)
ENTRIES = FactSpec(
    name="fact_gl_entry",
    key="gl_entry_key",
    natural_key={"journal_no": "string", "line_no": "int"},
    values={
        "gl_string": "string",
        "account_key": "bigint",
        "payee_no": "string",
        "posted_datetime": "timestamp_ntz",
        "amount": "decimal(18,2)",
    },
    derived=("account_key",),
    months_of="posted_datetime",
    hashes_whole_seconds=True,
)
DIM_ACCOUNT = ACCOUNTS.table
FACT_ENTRY = ENTRIES.table

LINE_KEY = list(ENTRIES.natural_key)
LINE_VALUES = ["gl_string", "payee_no", "posted_datetime", "amount"]
REQUIRED_LINE_COLUMNS = [*LINE_KEY, "posted_datetime", "amount"]


def normalize_account_number(column: str = "gl_string") -> Column:
    """Convert an account number to the core layer format by replacing each dash with `00`."""
    return replace_text(column, "-", "00")


def normalize_line_account() -> Column:
    """Return a ledger line's normalised account number, or the placeholder if it is null."""
    return or_default(normalize_account_number(), MISSING_PLACEHOLDER)


def conform_accounts(df: DataFrame) -> DataFrame:
    """Normalise the account number and fill nulls with defaults in account rows."""
    return with_defaults(
        df.withColumn("gl_string", normalize_account_number()), ACCOUNTS
    )


def account_changes(feed: DataFrame) -> DataFrame:
    """Drop landed account rows with a null key and conform the rest."""
    return conform_accounts(feed.filter(F.col("gl_string").isNotNull()))


def get_latest_accounts(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each account, conformed and hashed. `per` adds grouping columns."""
    changes = account_changes(feed).select(*ACCOUNTS.attributes, CHANGE_ID, *per)
    return ACCOUNTS.with_hashes(
        get_latest_records(changes, ["gl_string", *per], [CHANGE_ID])
    )


def prepare_staged_accounts(staging: DataFrame) -> DataFrame:
    """Conform and hash staged accounts. If normalised numbers collide, keep the row with the smallest original number."""
    accounts = conform_accounts(
        staging.select(*ACCOUNTS.attributes, F.col("gl_string").alias("_as_sent"))
    )
    return ACCOUNTS.with_hashes(
        get_earliest_records(accounts, ["gl_string"], ["_as_sent"]).drop("_as_sent")
    )


def conform_lines(df: DataFrame) -> DataFrame:
    """Normalise the account number and fill null account and payee numbers in ledger lines."""
    conformed_columns = {
        "gl_string": normalize_line_account(),
        "payee_no": or_default("payee_no", MISSING_PLACEHOLDER),
    }
    return df.withColumns(
        {name: expr for name, expr in conformed_columns.items() if name in df.columns}
    )


def get_valid_line_changes(
    feed: DataFrame, value_columns: Sequence[str] = tuple(LINE_VALUES)
) -> DataFrame:
    """Return the conformed key, `value_columns` and change ID of landed ledger rows with no null required column."""
    return conform_lines(
        feed.filter(all_not_null(REQUIRED_LINE_COLUMNS)).select(
            *LINE_KEY, *value_columns, CHANGE_ID
        )
    )


def get_latest_lines(
    feed: DataFrame, value_columns: Sequence[str] = tuple(LINE_VALUES)
) -> DataFrame:
    """Return the latest valid, conformed change for each ledger line."""
    return get_latest_records(
        get_valid_line_changes(feed, value_columns), LINE_KEY, [CHANGE_ID]
    )


def get_latest_hashed_lines(changes: DataFrame) -> DataFrame:
    """Return the latest change per line from the output of `get_valid_line_changes`, with hash columns.

    Deduplicates on `nk_hash` because it is also the join key of the subsequent merge.
    """
    hashes = ENTRIES.hashes()
    return get_latest_records(
        changes.withColumn(NK_HASH, hashes.pop(NK_HASH)), [NK_HASH], [CHANGE_ID]
    ).withColumns(hashes)


def with_end_as_text(versions: DataFrame) -> DataFrame:
    """Format the validity end timestamp as a string, since many clients cannot represent timestamps in the year 9999."""
    return versions.withColumn(END, format_timestamp(END))
