"""Strict parsing of JSON payloads.

Fields are declared as `variant` to preserve their JSON type: a number is never mistaken for a string, and
a type mismatch in one field does not null out the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_no_pushdown,
    or_default,
)
from starwright.functions.text import concat_text

# Parser limits: variants are built recursively, and Spark caps their size.
GREATEST_DEPTH = 1500
GREATEST_VALUE_BYTES = 128 * 2**20
PARSER_LIMIT_MESSAGE = "may exceed the parser's limits"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(GREATEST_DEPTH + 1),
}

# Maps Spark type names to JSON types. Numbers are omitted because Spark has several numeric types.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_json_object(
    df: DataFrame, name: str, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Parse `fields` (name to type) into struct column `name`; null unless `text` is exactly one well-formed object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    parsed as the first element of an array whose only other element must be a sentinel holding the text's checksum.
    """
    # Without this, a duplicate key anywhere in a variant makes it null. There is no per-call option.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    fields_ddl = ", ".join(
        [*(f"`{field}`: {dtype}" for field, dtype in fields.items()), "_seal: variant"]
    )
    wrapped = concat_text(
        "[", as_column(text), ',{"_seal":', checksum.cast("string"), "}]"
    )
    df = with_column_no_pushdown(
        df,
        name,
        F.from_json(wrapped, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS),
    )
    is_valid = (F.size(name) == 2) & (
        F.get(name, 1)["_seal"].try_cast("bigint") == checksum
    )
    return df.withColumn(name, F.when(is_valid, F.get(name, 0)))


def may_exceed_parser_limits(text: ColumnOrName) -> Column:
    """Check whether text that failed to parse could be valid JSON that exceeds the size or nesting limit."""
    bracket_count = F.length(text) - F.length(F.translate(text, "[{", ""))
    return (F.octet_length(text) > GREATEST_VALUE_BYTES // 2) | (
        bracket_count > GREATEST_DEPTH
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a JSON number with no fraction or exponent as a bigint, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    type_map = F.create_map(
        *(F.lit(type_name) for pair in JSON_TYPES.items() for type_name in pair)
    )
    return or_default(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], "number"
    )
