"""Incrementally maintained totals per account and month.

A state table tracks the lines included in the totals. A corrected line retracts its previous contribution,
only month partitions with changed totals are rewritten, and reapplying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure, make_table_load
from starwright.functions.columns import sum_money, or_default
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import enforce_constraints
from starwright.operators.sizing import fits_broadcast
from starwright.operators.skew import salted_join
from starwright.plans.ledger import ENTRIES, FACT_ENTRY, LINE_KEY, get_latest_lines
from starwright.plans.marts.ledger import posted_month
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize_and_measure
from starwright.storage.warehouse import Transaction

TOTALS_KEY = ["gl_string", "month"]
TRACKED_COLUMNS = ["gl_string", "posted_datetime", "amount"]

TOTALS = Table(
    "serving/mart_account_months",
    gl_string="string",
    month="date",
    line_count="bigint",
    amount="decimal(28,2)",
).partitioned("month")
LAST_CHANGES = Table(
    "serving/mart_account_months_last_changes",
    gl_string="string",
    month="date",
    old_lines="bigint",
    old_amount="decimal(28,2)",
    new_lines="bigint",
    new_amount="decimal(28,2)",
)
# The state table is initialized from the fact table, whose surrogate key distinguishes duplicate lines. Initial rows
# have no change ID, so any change supersedes them; lines inserted later have surrogate key 0. `replaced` holds a
# line's values before its latest change.
TRACKED_LINES = KeyedTable(
    Table(
        "serving/mart_account_months_lines",
        **FACT_ENTRY.types_of(*LINE_KEY, ENTRIES.key, *TRACKED_COLUMNS),
        source_record_id="bigint",
        replaced="struct<gl_string: string, posted_datetime: timestamp_ntz, amount: decimal(18,2)>",
    ).partitioned(FACT_ENTRY.partition),
    [*LINE_KEY, ENTRIES.key],
)


def build_totals(transaction: Transaction) -> None:
    """Fully rebuild the totals from the fact table, partitioned by month."""
    fact_df = transaction.read(FACT_ENTRY)
    enforce_constraints(
        {"fact rows without a key": fact_df.filter(F.col(ENTRIES.key).isNull())}
    )
    transaction.point(TRACKED_LINES.base, transaction.folders(FACT_ENTRY))
    transaction.point(TRACKED_LINES.changes, [])
    transaction.replace(
        TOTALS, _aggregate_account_months(fact_df.withColumn("sign", F.lit(1)))
    )


def refresh_totals(transaction: Transaction, feed: DataFrame) -> ActionCounts:
    """Apply a batch of new and corrected lines, ignoring changes older than the version already applied."""
    upserted_df = _upsert_tracked_lines(transaction, feed)
    additions = upserted_df.select(*TRACKED_COLUMNS, F.lit(1).alias("sign"))
    retractions = upserted_df.filter("replaced IS NOT NULL").select(
        "replaced.*", F.lit(-1).alias("sign")
    )
    deltas, metrics = materialize_and_measure(
        _aggregate_account_months(additions.unionByName(retractions)).filter(
            "line_count != 0 OR amount != 0"
        ),
        months=F.collect_set(F.col("month").cast("string")),
    )

    existing_df = transaction.read(TOTALS, metrics["months"])
    changed_count = transaction.replace(
        LAST_CHANGES,
        deltas.join(
            existing_df.toDF(*TOTALS_KEY, "old_lines", "old_amount"), TOTALS_KEY, "left"
        )
        .fillna({"old_lines": 0, "old_amount": 0})
        .selectExpr(
            "*",
            "old_lines + line_count AS new_lines",
            "old_amount + amount AS new_amount",
        ),
    )
    updated_df = (
        transaction.read(LAST_CHANGES)
        .filter("new_lines > 0")
        .select(*TOTALS_KEY, "new_lines", "new_amount")
    )
    merged_df = existing_df.join(deltas, TOTALS_KEY, "left_anti").union(updated_df)
    transaction.replace_partitions(TOTALS, merged_df, emptied=metrics["months"])
    return ActionCounts(updated=changed_count)


def _upsert_tracked_lines(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Upsert new and corrected lines into the state table and return the upserted rows."""
    state_df = TRACKED_LINES.read(
        transaction, feed.select(*LINE_KEY) if fits_broadcast(feed) else None
    )
    prior_df = state_df.select(
        *TRACKED_LINES.key,
        F.col(CHANGE_ID).alias("counted_id"),
        F.struct(*TRACKED_COLUMNS).alias("replaced"),
    )
    lines = salted_join(
        prior_df, get_latest_lines(feed, TRACKED_COLUMNS), LINE_KEY, "right"
    ).fillna({ENTRIES.key: 0})
    return TRACKED_LINES.upsert(
        transaction,
        lines.filter(or_default(F.col(CHANGE_ID) > F.col("counted_id"), True)),
    )


def _aggregate_account_months(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("gl_string", posted_month())
    return grouped.agg(
        F.sum("sign").alias("line_count"),
        sum_money(F.col("sign") * F.col("amount")).alias("amount"),
    )


REFRESH_TOTALS = Procedure(
    "dbo.usp_refresh_mart_account_months", make_table_load(ENTRY_FEED, refresh_totals)
)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the account totals from the entry feed and return the changed rows with their old and new values."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [FACT_ENTRY, ENTRY_FEED])
    with warehouse.transaction() as transaction:
        build_totals(transaction)
    REFRESH_TOTALS.run(warehouse, "pkg_mart_account_months")
    return warehouse.read(LAST_CHANGES)
