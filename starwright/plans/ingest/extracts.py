"""Database extracts: watermark-based incremental reads and PII masking on ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure, make_table_load
from starwright.control.registry import (
    LOAD_ID,
    get_watermark,
    register_loads,
    get_registered_extracts,
    update_watermarks,
)
from starwright.functions.columns import any_of, or_default, named_struct
from starwright.functions.privacy import mask_contacts, pseudonymize
from starwright.functions.times import day_of, moment
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import deduplicate_by_id
from starwright.operators.ordered import max_before, with_window_measures
from starwright.operators.skew import salted_join
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.setup import (
    DEMO_SALT,
    quarantine,
    raw_table_for,
    read_table,
    create_sandbox_warehouse,
)
from starwright.sources.extract import Watermark, next_watermark
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    CHANGE_ID,
    CHANGE_TIME,
    ENTRY_FEED,
    LANDED,
    REGISTRY,
)
from starwright.sources.table import Table
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

PACKAGE = "pkg_gl_entry_intermediate"

FEEDS = {feed.name: feed for feed in (ACCOUNT_FEED, ENTRY_FEED)}

WATERMARK_UPDATES = Table(
    "admin/mark_moves",
    etl_config_id="bigint",
    table_name="string",
    pending_rows="bigint",
    new_record_date="timestamp_ntz",
    new_record_id="bigint",
)
MASKED_ENTRIES = Table(
    "staging/stg_gl_entry_masked",
    **{
        name: data_type
        for name, data_type in ENTRY_FEED.columns.items()
        if name != "entered_by"
    },
    entered_by_token="string",
    masked="boolean",
)


def extract(
    transaction: Transaction,
    feed: Table,
    source: DataFrame,
    look_back: timedelta | None = None,
) -> ActionCounts:
    """Append the `source` rows past the feed's watermark to the raw layer and advance the watermark.

    The rows and the watermark are committed atomically, so a restart neither loses nor duplicates rows.
    An unregistered feed is read in full and registered with its watermark. If `look_back` is set,
    late-arriving rows within that window behind the watermark are also loaded, and older ones are
    quarantined. Use `late_rows_behind_mark` to size the window.
    """
    extracts = get_registered_extracts(transaction.read(REGISTRY), [feed.name])
    watermark = get_watermark(extracts[-1]) if extracts else Watermark()
    raw_table = raw_table_for(feed)
    if look_back is None:
        changes = deduplicate_by_id(
            feed.conform(source).filter(watermark.pending()), CHANGE_ID
        )
    else:
        changes = _find_new_changes(transaction, feed, source)
        within_look_back = watermark.moved_back(look_back).pending()
        quarantine(
            transaction,
            feed,
            changes.filter(~or_default(within_look_back, False)),
            F.lit("behind the look-back"),
        )
        changes = changes.filter(within_look_back)

    observation = Observation()
    if row_count := transaction.append(
        raw_table, changes.observe(observation, next_watermark().alias("mark"))
    ):
        advance_watermark(transaction, feed, observation.get["mark"])
    return ActionCounts(inserted=row_count)


def advance_watermark(
    transaction: Transaction, feed: Table, new_watermark: Row
) -> None:
    """Advance a feed's watermark to the result of `next_watermark`, never backwards. Register the feed if it is new."""
    spark = transaction.spark
    extracts = get_registered_extracts(transaction.read(REGISTRY), [feed.name])
    if not extracts:
        names = {
            "package_name": f"pkg_{feed.name}",
            "table_name": feed.name,
            "sproc_name": build_extract_procedure(feed).name,
        }
        register_loads(
            transaction, [{"table_type": "extract", **names, **new_watermark.asDict()}]
        )
    elif get_watermark(extracts[-1]).is_before(get_watermark(new_watermark)):
        update_watermarks(
            transaction,
            REGISTRY.row(
                spark, etl_config_id=extracts[-1][LOAD_ID], **new_watermark.asDict()
            ),
        )


def build_extract_procedure(
    feed: Table, look_back: timedelta | None = None
) -> Procedure:
    """Build the procedure that runs `extract` on a landed feed."""

    def load(transaction: Transaction, at: datetime) -> ActionCounts:
        return extract(transaction, feed, transaction.read(feed), look_back)

    return Procedure(f"dbo.usp_merge_{feed.name}", load)


def _find_new_changes(
    transaction: Transaction, feed: Table, source: DataFrame
) -> DataFrame:
    # A literal lower bound lets the scan skip files from older batches.
    (min_change_time,) = source.agg(F.min(CHANGE_TIME)).first()
    existing = transaction.read(raw_table_for(feed)).filter(
        F.col(CHANGE_TIME) >= moment(min_change_time)
    )
    return materialize(
        deduplicate_by_id(feed.conform(source), CHANGE_ID).join(
            existing, CHANGE_ID, "left_anti"
        )
    )


def _advance_watermarks(transaction: Transaction, at: datetime) -> ActionCounts:
    """Advance each active extract's watermark past its backlog, e.g. after an external backfill, and log the updates."""
    extracts = get_registered_extracts(transaction.read(REGISTRY), FEEDS)
    by_feed = {
        feed: [entry for entry in extracts if entry.table_name == name]
        for name, feed in FEEDS.items()
    }
    updates = (
        _compute_watermark_updates(entries, transaction.read(feed))
        for feed, entries in by_feed.items()
        if entries
    )
    transaction.replace(
        WATERMARK_UPDATES,
        reduce(
            DataFrame.unionByName, updates, WATERMARK_UPDATES.empty(transaction.spark)
        ),
    )
    column_mapping = {"new_record_date": CHANGE_TIME, "new_record_id": CHANGE_ID}
    update_watermarks(
        transaction,
        transaction.read(WATERMARK_UPDATES).withColumnsRenamed(column_mapping),
    )
    return ActionCounts(updated=len(extracts))


def _compute_watermark_updates(extracts: Sequence[Row], feed: DataFrame) -> DataFrame:
    """Compute the watermark update for each extract of a feed in a single scan from their earliest watermark."""
    pending = feed.select(CHANGE_ID, CHANGE_TIME).filter(
        any_of(get_watermark(entry).pending() for entry in extracts)
    )
    updates = F.array(*map(_build_watermark_update, extracts)).alias("moves")
    return deduplicate_by_id(pending, CHANGE_ID).agg(updates).select(F.inline("moves"))


def _build_watermark_update(entry: Row) -> Column:
    watermark = get_watermark(entry)
    pending_rows = F.count_if(watermark.pending())
    # If any row is past this watermark, the overall latest row is too, so no per-extract filter is needed.
    new_watermark = F.when(pending_rows > 0, next_watermark())
    return named_struct(
        etl_config_id=F.lit(entry[LOAD_ID]),
        table_name=F.lit(entry.table_name),
        pending_rows=pending_rows,
        new_record_date=F.coalesce(new_watermark[CHANGE_TIME], moment(watermark.date)),
        new_record_id=F.coalesce(new_watermark[CHANGE_ID], F.lit(watermark.change_id)),
    )


def stage_masked_entries(
    transaction: Transaction, feed: DataFrame, salt: str
) -> ActionCounts:
    """Overwrite staging with the landed ledger rows, tokenising the author and masking contact details in the memo."""
    entries = deduplicate_by_id(feed, CHANGE_ID).withColumn(
        "_masked_memo", mask_contacts("memo")
    )
    sanitized_columns = {
        "entered_by_token": pseudonymize("entered_by", salt),
        "memo": F.col("_masked_memo"),
        "masked": ~F.col("_masked_memo").eqNullSafe(F.col("memo")),
    }
    return ActionCounts(
        inserted=transaction.replace(
            MASKED_ENTRIES, entries.withColumns(sanitized_columns)
        )
    )


def entry_masking(salt: str) -> Procedure:
    """Build the procedure that stages landed ledger rows, tokenising the author with `salt`."""
    return Procedure(
        "ingest.mask_entries",
        make_table_load(ENTRY_FEED, partial(stage_masked_entries, salt=salt)),
    )


EXTRACT_ACCOUNTS = build_extract_procedure(ACCOUNT_FEED)
EXTRACT_ENTRIES = build_extract_procedure(ENTRY_FEED)
ADVANCE_WATERMARKS = Procedure("ingest.advance_marks", _advance_watermarks)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ledger rows past the registered watermark into the raw layer and return them."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    EXTRACT_ENTRIES.run(warehouse, PACKAGE, at=LOAD_TIME)
    return warehouse.read(raw_table_for(ENTRY_FEED))


def high_water_mark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending row count and next watermark for each active extract."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [REGISTRY, *FEEDS.values()])
    ADVANCE_WATERMARKS.run(warehouse, PACKAGE)
    return warehouse.read(WATERMARK_UPDATES)


def late_rows_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per landing date, the late-arriving rows that a timestamp watermark would have skipped.

    The maximum lag indicates how large the look-back window needs to be.
    """
    feed = read_table(spark, data_dir, ENTRY_FEED).select(
        CHANGE_ID, CHANGE_TIME, LANDED
    )
    batches = feed.groupBy(F.lit(ENTRY_FEED.name).alias("feed"), LANDED).agg(
        F.max(CHANGE_TIME).alias("newest")
    )
    batches_with_watermark = with_window_measures(
        materialize(batches), ["feed"], [LANDED], {"mark": max_before("newest")}
    )
    watermarks = batches_with_watermark.select(LANDED, "mark")
    lag_seconds = F.when(
        F.col(CHANGE_TIME) < F.col("mark"),
        (F.col("mark") - F.col(CHANGE_TIME)).cast("bigint"),
    )
    return (
        salted_join(feed.distinct(), watermarks, [LANDED], probe=feed)
        .groupBy(day_of(LANDED).alias("landed_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(lag_seconds).alias("behind_rows"),
            F.max(lag_seconds).alias("max_behind_seconds"),
        )
    )


def mask_personal_columns(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return staged ledger rows with the author tokenised and email addresses and phone numbers masked in the memo."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [ENTRY_FEED])
    entry_masking(salt).run(warehouse, PACKAGE)
    staged = warehouse.read(MASKED_ENTRIES)
    return staged.select(
        CHANGE_ID,
        "journal_no",
        "line_no",
        "amount",
        "memo",
        "entered_by_token",
        "masked",
    )
