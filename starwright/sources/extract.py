"""Incremental extraction from a source table (Parquet, JDBC or any other DataFrame)."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.times import moment
from starwright.sources.schemas import CHANGE_ID, CHANGE_TIME, LANDED


@dataclass(frozen=True)
class Watermark:
    """A source's high watermark: the timestamp and change ID of the last extracted row."""

    date: datetime | None = None
    change_id: int | None = None

    def moved_back(self, lookback: timedelta) -> Watermark:
        """Return a watermark rewound by `lookback`, so that all rows in that interval are extracted again."""
        return Watermark(self.date and self.date - lookback)

    def is_before(self, other: Watermark) -> bool:
        """Return whether the change at `other` is still pending relative to this watermark."""
        if self.date is None or other.date is None:
            return self.date is None
        return (
            self.date <= other.date
            if self.change_id is None
            else astuple(self) < astuple(other)
        )

    def pending(self) -> Column:
        """Return a filter for rows past the watermark. It compares only with literals to allow predicate pushdown."""
        if self.date is None:
            return F.lit(True)
        change_time = F.col(CHANGE_TIME)
        watermark_time = moment(self.date)
        if self.change_id is None:
            return change_time >= watermark_time
        return (change_time >= watermark_time) & (
            (change_time > watermark_time) | (F.col(CHANGE_ID) > self.change_id)
        )


def next_watermark() -> Column:
    """Return the aggregate for the next watermark. The struct ensures the timestamp and ID come from the same row."""
    return F.max(F.struct(CHANGE_TIME, CHANGE_ID))


def landed_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a filter for rows that landed in `[start, end)`. Pass None to leave either side unbounded."""
    after_start = F.col(LANDED) >= moment(start) if start else F.lit(True)
    return after_start & (F.col(LANDED) < moment(end)) if end else after_start
