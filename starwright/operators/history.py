"""Build SCD version history from a full change feed, using source timestamps as effective dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import OPEN_END, moment
from starwright.operators.dedup import get_latest_records
from starwright.operators.ordered import (
    final,
    following,
    with_window_measures,
    position,
    previous,
)
from starwright.operators.specs import CURRENT, END, START, DimensionSpec


def build_history(
    changes_df: DataFrame, spec: DimensionSpec, time: str, tiebreaker: str
) -> DataFrame:
    """Return one row per version, numbered by `version_no`, regardless of the order changes arrived in.

    A new version starts whenever the Type 2 values differ from the previous change. All versions of a key take the
    Type 1 values of its latest change. Changes with the same key and timestamp are deduplicated, keeping the
    highest `tiebreaker`.
    """
    key_cols = list(spec.natural_key)
    changes_df = changes_df.select(
        *spec.attributes, F.col(time).alias(START), tiebreaker
    )
    tracked_values = F.struct(*key_cols, *spec.type2)
    measures = {"_before": previous(tracked_values)}
    if spec.type1:
        measures["_last"] = final(F.struct(*spec.type1))
    windowed_df = with_window_measures(
        get_latest_records(changes_df, [*key_cols, START], [tiebreaker]),
        key_cols,
        [START],
        measures,
        probe=changes_df,
    )
    starts_df = windowed_df.filter(~F.col("_before").eqNullSafe(tracked_values))
    starts_df = starts_df.select(
        *key_cols,
        *(F.col("_last")[name].alias(name) for name in spec.type1),
        *spec.type2,
        START,
    )
    versions_df = with_window_measures(
        starts_df,
        key_cols,
        [START],
        {"version_no": position(), END: following(START)},
        probe=changes_df,
    )
    return versions_df.withColumns(
        {CURRENT: F.col(END).isNull(), END: F.coalesce(END, moment(OPEN_END))}
    )
