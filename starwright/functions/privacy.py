"""Pseudonymization of personal identifiers and PII masking for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column
from starwright.functions.hashing import row_hash
from starwright.functions.text import ascii_lower

# Email addresses and international phone numbers. An email match only begins at the start of a word or the end
# of the previous match, and never backtracks, which keeps the scan linear on very long unbroken text.
EMAIL_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
PHONE_PATTERN = r"\+[0-9](?:[ -]?[0-9]){7,14}"


def pseudonymize(value: ColumnOrName, salt: str) -> Column:
    """Return a salted hash usable as a join key, ignoring ASCII case and surrounding spaces. Blank values give null."""
    if not salt:
        raise ValueError(
            "tokens need a salt; without one they can be reversed by guessing"
        )
    trimmed = F.trim(value)
    return F.when(trimmed != "", row_hash(F.lit(salt), ascii_lower(trimmed)))


def mask_contacts(text: ColumnOrName) -> Column:
    """Replace email addresses with `[email]`, then phone numbers with `[phone]`."""
    text = as_column(text)
    masked = F.regexp_replace(
        F.regexp_replace(text, EMAIL_PATTERN, "[email]"), PHONE_PATTERN, "[phone]"
    )
    return F.when(text.contains("@") | text.contains("+"), masked).otherwise(text)


def contains_email(text: ColumnOrName) -> Column:
    """Check whether the text contains an email address."""
    return as_column(text).contains("@") & as_column(text).rlike(EMAIL_PATTERN)


def contains_phone(text: ColumnOrName) -> Column:
    """Check whether the text contains an international phone number."""
    return as_column(text).contains("+") & as_column(text).rlike(PHONE_PATTERN)
