"""Parse paginated payee API responses. Each page is a JSON object with the payees in an `items` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import with_column_no_pushdown
from starwright.functions.payloads import json_string, with_json_object

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

PERSONAL_FIELDS = ("name", "email", "phone")
PAYEE_SCHEMA = (
    "struct<payee_no: variant, name: variant, email: variant, phone: variant,"
    " address: struct<city: variant, country: variant>>"
)
# Expected JSON type of each field requested from the API. All fields are nullable.
REQUESTED_FIELDS = {
    "payee_no": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
    "address": "object",
}


def answer() -> Column:
    """Return the response body if the HTTP status is 200, otherwise null."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def with_items(responses: DataFrame) -> DataFrame:
    """Add `items` as an array of variants, or null if the request failed or the body has no such array."""
    # Each item is a separate variant, so the variant size limit applies per item rather than per page.
    parsed = with_json_object(responses, "items", answer(), {"items": "array<variant>"})
    return parsed.withColumn("items", F.col("items")["items"])


def explode_items(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of `with_items` into one row per item, with its array index in `place`.

    A page with no items still yields one row. Non-string values become null, so an item counts as a payee
    if its `payee_no` is not null.
    """
    items = pages.select(
        "response_id",
        *passthrough_cols,
        F.posexplode_outer("items").alias("place", "item"),
    )
    payee = F.col("payee")
    return with_column_no_pushdown(
        items, "payee", F.col("item").try_cast(PAYEE_SCHEMA)
    ).select(
        "response_id",
        *passthrough_cols,
        "place",
        *(
            json_string(payee[name]).alias(name)
            for name in ("payee_no", *PERSONAL_FIELDS)
        ),
        *(
            json_string(payee["address"][name]).alias(name)
            for name in ("city", "country")
        ),
    )
