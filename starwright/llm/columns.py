"""Text column expressions, and helpers that isolate input columns from intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column, or_default

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(or_default(text, ""), F.lit(WORD_PATTERN)).cast("bigint")


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode `text` as UTF-8, returning empty bytes for null."""
    return or_default(as_column(text).cast("binary"), b"")


def pack(df: DataFrame, /, **working_columns: ColumnOrName) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `working_columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in working_columns.items()),
    )


def unpack(packed: DataFrame, /, **result_columns: ColumnOrName) -> DataFrame:
    """Restore the input columns and append `result_columns`, which replace any columns of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_names = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced_names
    )
    columns = {
        **{name: F.col("row").getField(name) for name in passthrough_names},
        **result_columns,
    }
    return packed.select(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
