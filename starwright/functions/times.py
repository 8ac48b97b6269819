"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone and shift times
that fall in a DST gap. These helpers avoid that conversion, so results are the same in every time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column

OPEN_END = datetime(9999, 12, 31)


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the start of year 1, truncating fractional seconds."""
    return (as_column(timestamp) - moment(datetime.min)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed, so 0.9 s to 1.1 s counts as one."""
    return whole_seconds(end) - whole_seconds(start)


def seconds(count: Column | int) -> Column:
    """Build an interval of `count` seconds."""
    return F.expr("INTERVAL 1 SECOND") * count


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, period: str = "month") -> Column:
    """Return the first day of the timestamp's month, quarter or year."""
    return F.trunc(day_of(timestamp), period)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + seconds(F.hour(timestamp) * 3600)
