"""Row hashes for key matching and change detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column, or_default
from starwright.functions.times import format_timestamp

SEPARATOR = "|"


def sha256(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


def row_hash(*values: ColumnOrName, escaped: bool = False) -> Column:
    """Return the SHA-256 digest of the values joined by `|`.

    The unescaped form skips nulls and does not escape separators, so `('a|b', 'c')` collides with
    `('a', 'b|c')` and `(null, 'a')` with `('a', null)`. It is the default for compatibility with hashes in
    existing warehouses. With `escaped`, distinct values always serialize differently; new tables should use it.
    """
    return sha256(_concat_values(*values, escaped=escaped))


def _concat_values(*values: ColumnOrName, escaped: bool) -> Column:
    parts = [as_column(value).cast("string") for value in values]
    if escaped:
        parts = [
            or_default(F.regexp_replace(part, r"[\\|]", r"\\$0"), r"\N")
            for part in parts
        ]
    return F.concat_ws(SEPARATOR, *parts)


def typed_hash(
    columns: Mapping[str, str], escaped: bool = False, whole_seconds: bool = False
) -> Column:
    """Return the row hash of `columns` (name to type). Set `whole_seconds` to ignore fractional seconds."""
    return sha256(typed_hash_input(columns, escaped, whole_seconds))


def typed_hash_input(
    columns: Mapping[str, str], escaped: bool = False, whole_seconds: bool = False
) -> Column:
    """Return the serialized string that `typed_hash` hashes."""

    def normalize(name: str, dtype: str) -> ColumnOrName:
        if whole_seconds and dtype.startswith("timestamp"):
            return format_timestamp(name)
        # An instant's string form depends on the session time zone and is ambiguous when DST ends.
        return F.unix_micros(name) if dtype in ("timestamp", "timestamp_ltz") else name

    return _concat_values(
        *(normalize(name, dtype.lower()) for name, dtype in columns.items()),
        escaped=escaped,
    )


def pack_hash(stored: Column, computed: Column) -> Column:
    """Encode a stored hash as an empty string if it equals `computed`, else prefix it with `=`. Nulls stay null."""
    return F.when(stored == computed, "").otherwise(F.concat(F.lit("="), stored))


def unpack_hash(packed: Column, computed: Column) -> Column:
    """Restore the original hash from the output of `pack_hash`."""
    return F.when(packed == "", computed).otherwise(F.substr(packed, F.lit(2)))


def hex_prefix_to_long(digest: ColumnOrName, hex_digits: int) -> Column:
    """Convert the leading hex digits of a hash to a bigint. At most 15 digits fit."""
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")
