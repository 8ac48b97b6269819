"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_column(column: ColumnOrName) -> Column:
    """Return a `Column` for a column name or expression."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if all the named columns are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in column_names), F.lit(True)
    )


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none matches."""
    return F.coalesce(
        *(F.when(cond, label) for label, cond in conditions.items()), F.lit(otherwise)
    )


def or_default(column: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(column, F.lit(default))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or zero if it has no non-null values."""
    return or_default(F.sum(amount), 0).cast(MONEY_TOTAL_TYPE)


def select_and_cast(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns (name to Spark type) in order, casting each to its type."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters reuse its result.

    Spark pushes filters below a plain projection, re-evaluating the expression for each
    reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))
