"""Text cleaning, strict casting of string columns, and quoting for generated scripts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column

# Input formats accepted by typed staging columns. Year 0000 is invalid.
INTEGER_PATTERN = r"[0-9]{1,9}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"


def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, F.lit(old), F.lit(new))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A to Z, so the result is the same in every locale and Unicode version."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on ASCII-only text, `lower` is equivalent and several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def strict_cast(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches the regex `pattern`, returning null otherwise."""
    column = as_column(text)
    return F.when(column.rlike(rf"\A(?:{pattern})\z"), column.try_cast(data_type))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def quote_identifier(name: ColumnOrName) -> Column:
    """Quote a name as a bracketed T-SQL identifier."""
    return concat_text("[", replace_text(name, "]", "]]"), "]")


def quote_literal(text: ColumnOrName) -> Column:
    """Quote text as a T-SQL Unicode string literal."""
    return concat_text("N'", replace_text(text, "'", "''"), "'")
