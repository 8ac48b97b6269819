"""Declarative, incremental ingestion of a source table, one delivery at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.control.definitions import Transformation
from starwright.functions.columns import (
    all_not_null,
    first_matching_label,
    select_and_cast,
)
from starwright.functions.hashing import typed_hash
from starwright.functions.privacy import mask_contacts, pseudonymize
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.dedup import get_latest_records, deduplicate_by_id
from starwright.sources.table import Table
from starwright.storage.loading import load_staging
from starwright.storage.scratch import materialize_and_measure
from starwright.storage.warehouse import Transaction

BEHIND_MARK = "behind_mark"
INCOMPLETE = "incomplete"
SEEN_FOLDERS = 32

DELIVERY_LOG = Table(
    "admin/intake_deliveries",
    table_name="string",
    delivery="int",
    loaded_datetime="timestamp_ntz",
    new_rows="bigint",
    behind_rows="bigint",
    incomplete_rows="bigint",
    mark="timestamp_ntz",
)


@dataclass(frozen=True, kw_only=True)
class TableIngestion:
    """Upserts the latest record for each `key` into staging, ordered by the column `newest`.

    The watermark is the maximum timestamp seen so far in the column `mark`. Rows more than `look_back` behind it are
    quarantined, as are rows with a null key, `newest` or `required` value. Before any row is written, `tokenised`
    columns are replaced by `<name>_token` and contact details are masked in `masked` columns. Exact duplicates,
    within a delivery or across deliveries, are ignored.
    """

    name: str
    source: Transformation
    columns: Mapping[str, str]
    key: Sequence[str]
    newest: str
    mark: str
    look_back: timedelta
    required: Sequence[str] = ()
    tokenised: Sequence[str] = ()
    masked: Sequence[str] = ()
    salt: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.key,
            self.newest,
            self.mark,
            *self.required,
            *self.tokenised,
            *self.masked,
        }
        Table(self.name, **self.columns).check_names(referenced_columns)

    @property
    def table(self) -> Table:
        """The staging table, with each row's `delivery` number."""
        return Table(f"staging/{self.name}", **self._stored_columns, delivery="int")

    @property
    def quarantine(self) -> Table:
        """The table of rejected rows, each with its `reason`."""
        return self.table.at(f"quarantine/{self.name}", reason="string")

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        bookmark_key = f"intake of {self.name}"
        event_time = F.col(self.mark).cast("timestamp_ntz")
        reason = F.col("reason")
        state = transaction.bookmarks.get(bookmark_key, {"delivery": 0, "mark": None})
        delivery = state["delivery"] + 1
        watermark = state["mark"] and datetime.fromisoformat(state["mark"])
        required = map(self._stored_name, (*self.key, self.newest, *self.required))
        reject_conditions = {
            BEHIND_MARK: event_time < moment(watermark) - F.lit(self.look_back),
            INCOMPLETE: ~all_not_null(required),
        }
        new_df, metrics = materialize_and_measure(
            self._unseen(transaction).withColumns(
                {
                    "delivery": F.lit(delivery),
                    "reason": first_matching_label(reject_conditions),
                }
            ),
            new_rows=F.count("*"),
            behind_rows=F.count_if(reason == BEHIND_MARK),
            incomplete_rows=F.count_if(reason == INCOMPLETE),
            mark=F.greatest(F.max(event_time), moment(watermark)).cast("string"),
        )
        transaction.bookmarks[bookmark_key] = {
            "delivery": delivery,
            "mark": metrics["mark"],
        }
        entry = {
            "table_name": self.name,
            "delivery": delivery,
            "loaded_datetime": at,
            **metrics,
        }
        transaction.append(DELIVERY_LOG, DELIVERY_LOG.row(transaction.spark, **entry))
        if not metrics["new_rows"]:
            return ActionCounts()
        transaction.append(self._seen, new_df)
        transaction.compact(self._seen, SEEN_FOLDERS)
        transaction.append(self.quarantine, new_df.filter(reason.isNotNull()))
        key = list(map(self._stored_name, self.key))
        latest_df = get_latest_records(
            new_df.filter(reason.isNull()), key, [self.newest, "_digest"]
        )
        return load_staging(
            transaction, self.table, latest_df, key, version=self.newest
        )

    def _unseen(self, transaction: Transaction) -> DataFrame:
        """Return new source rows, deduplicated, with PII tokenized or masked and a row hash in `_digest`."""
        source_df = select_and_cast(self.source(transaction), self.columns)
        token_columns = {
            name: pseudonymize(F.col(name).cast("string"), self.salt)
            for name in self.tokenised
        }
        df = source_df.withColumns(
            token_columns | {name: mask_contacts(name) for name in self.masked}
        )
        digest = F.unhex(
            F.left(typed_hash(self._stored_columns, escaped=True), F.lit(32))
        )
        df = deduplicate_by_id(
            df.toDF(*self._stored_columns).withColumn("_digest", digest), "_digest"
        )
        if not transaction.folders(self._seen):
            return df
        # A literal lower bound can be pushed down, so the scan skips digests older than this delivery's earliest row.
        (min_event_time,) = source_df.agg(F.min(self.mark).cast("string")).first()
        in_range = F.col(self.mark).isNull() | (
            F.col(self.mark) >= F.lit(min_event_time).cast(self.columns[self.mark])
        )
        return df.join(
            transaction.read(self._seen).filter(in_range), "_digest", "left_anti"
        )

    @property
    def _seen(self) -> Table:
        return Table(
            f"admin/{self.name}_seen",
            _digest="binary",
            **{self.mark: self.columns[self.mark]},
        )

    @property
    def _stored_columns(self) -> dict[str, str]:
        columns = self.columns | dict.fromkeys(self.tokenised, "string")
        return {self._stored_name(name): dtype for name, dtype in columns.items()}

    def _stored_name(self, name: str) -> str:
        return f"{name}_token" if name in self.tokenised else name
