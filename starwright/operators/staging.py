"""Upserts and snapshot diffs for tables with one row per primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import first_matching_label, matching_labels
from starwright.operators.actions import ACTION_COLUMN, INSERT, UPDATE
from starwright.operators.matching import match


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Overwrite all columns of matched rows, even with nulls, and insert unmatched rows. Nothing is deleted.

    If `version_column` is set, a row is only overwritten by a higher version. The added `action_type` column
    is INSERT, UPDATE (even if no value changed), or null for untouched rows.
    """
    old, new = F.col("old"), F.col("new")
    action = first_matching_label(
        {
            INSERT: old.isNull(),
            UPDATE: (
                new[version_column] > old[version_column]
                if version_column
                else new.isNotNull()
            ),
        }
    )
    merged_row = F.when(action.isNull(), old).otherwise(new)
    output_columns = (
        name if name in key else merged_row[name].alias(name) for name in target.columns
    )
    return match(target, source.select(*target.columns), key).select(
        *output_columns, action.alias(ACTION_COLUMN)
    )


def snapshot_diff(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `inserted`, `missing` and `changed` keys, with the names of the changed columns.

    Values are compared column by column, so a hash collision cannot mask a change.
    """
    old, new = F.col("old"), F.col("new")
    change_type = first_matching_label(
        {"inserted": old.isNull(), "missing": new.isNull()}, otherwise="changed"
    )
    changed_names = matching_labels(
        {
            name: ~old[name].eqNullSafe(new[name])
            for name in before.columns
            if name not in key
        }
    )
    changed_columns = F.when(change_type == "changed", F.array_join(changed_names, ","))
    return (
        match(before, after.select(*before.columns), key)
        .filter(~old.eqNullSafe(new))
        .select(
            *key, change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )
