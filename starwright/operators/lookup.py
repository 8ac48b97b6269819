"""Surrogate key lookups that never drop or duplicate input rows, even if the dimension history is inconsistent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import or_default, named_struct
from starwright.functions.times import OPEN_END, moment
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.ordered import (
    last_known,
    with_window_measures,
    position,
    sum_before,
)
from starwright.operators.sizing import broadcast_if_narrow
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT, END, START, DimensionSpec
from starwright.storage.scratch import materialize, materialize_and_measure

# Keys with up to this many versions use a linear search per row. Longer histories use an as-of join.
MAX_SHORT_HISTORY_VERSIONS = 64


def lookup_current(
    df: DataFrame,
    dimension: DataFrame,
    spec: DimensionSpec,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the highest current surrogate key (-1 if none) and the number of current versions as `matches`."""
    key_cols = list(spec.natural_key)
    versions_df = spec.members(dimension)
    current_df = (
        versions_df.filter(CURRENT)
        .groupBy(*key_cols)
        .agg(F.max(spec.key).alias(spec.key), F.count("*").alias("matches"))
    )
    current_df = broadcast_if_narrow(
        current_df, versions_df.filter(CURRENT).select(*key_cols, spec.key, CURRENT)
    )
    return salted_join(df, current_df, key_cols, "left", probe).fillna(
        {spec.key: UNKNOWN_KEY, "matches": 0}
    )


class VersionLookup:
    """Point-in-time lookup of dimension versions.

    A version is valid from its start (inclusive) to its end (exclusive). If versions overlap, the highest
    surrogate key is used. Build the lookup once and reuse it across tables.
    """

    def __init__(
        self, dimension: DataFrame, spec: DimensionSpec, attributes: Sequence[str] = ()
    ) -> None:
        self._key = list(spec.natural_key)
        self._surrogate = spec.key
        self._attributes = list(attributes)
        dimension = spec.members(dimension)
        self._versions = dimension.select(
            *self._key, START, END, F.struct(spec.key, *attributes).alias("member")
        )
        long_keys_df = (
            dimension.groupBy(*self._key)
            .count()
            .filter(F.col("count") > MAX_SHORT_HISTORY_VERSIONS)
            .drop("count")
        )
        self._long_keys = self._timeline = None
        short_history_df = self._versions
        if not long_keys_df.isEmpty():
            self._long_keys = materialize(long_keys_df)
            short_history_df, long_history_df = self._split(self._versions)
            self._timeline = _timeline(long_history_df, self._key, spec.key)
        history = F.collect_list(F.struct(START, END, "member")).alias("_history")
        sizing_df = dimension.select(
            *dict.fromkeys([*self._key, START, END, spec.key, *attributes])
        )
        self._histories = broadcast_if_narrow(
            short_history_df.groupBy(*self._key).agg(history), sizing_df
        )

    def as_of(
        self, df: DataFrame, time: str, probe: DataFrame | None = None
    ) -> DataFrame:
        """Add the surrogate key (-1 if no version is valid), the attributes and `valid_versions` as of `time`.

        `valid_versions` is null if the natural key is not in the dimension.
        """
        if self._timeline is None:
            joined_df = self._search_histories(df, time, probe)
        else:
            short_history_df, long_history_df = self._split(df, probe)
            as_of_df = as_of_join(
                long_history_df, self._timeline, self._key, F.col(time)
            )
            joined_df = self._search_histories(
                short_history_df, time, probe
            ).unionByName(as_of_df)
        member = F.col("_found")["member"]
        return joined_df.select(
            *df.columns,
            or_default(member[self._surrogate], UNKNOWN_KEY).alias(self._surrogate),
            *(member[name].alias(name) for name in self._attributes),
            F.col("_found")["valid"].cast("bigint").alias("valid_versions"),
        )

    def next_after(
        self, df: DataFrame, time: str, probe: DataFrame | None = None
    ) -> DataFrame:
        """Add the surrogate key of the first version that starts after `time`, or -1 if there is none."""
        # Reverse the time axis so that the backward as-of join finds the next version.
        starts_df = self._versions.select(
            *self._key,
            (moment(OPEN_END) - F.col(START) + F.expr("INTERVAL 1 MICROSECOND")).alias(
                "_time"
            ),
            F.col("member")[self._surrogate].alias("_rank"),
            F.col("member")[self._surrogate].alias("_found"),
        )
        joined_df = as_of_join(
            df, starts_df, self._key, moment(OPEN_END) - F.col(time), probe
        )
        return joined_df.select(
            *df.columns, or_default("_found", UNKNOWN_KEY).alias(self._surrogate)
        )

    def _split(
        self, df: DataFrame, probe: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (short or no history, long history), materializing the latter."""
        short_history_df = salted_join(
            df, self._long_keys, self._key, "left_anti", probe
        )
        return short_history_df, materialize(
            salted_join(df, self._long_keys, self._key, "left_semi", probe)
        )

    def _search_histories(
        self, df: DataFrame, time: str, probe: DataFrame | None
    ) -> DataFrame:
        valid_versions = F.filter(
            "_history",
            lambda version: (version[START] <= F.col(time))
            & (F.col(time) < version[END]),
        )
        joined_df = salted_join(
            df, self._histories, self._key, "left", probe
        ).withColumn("_valid", valid_versions["member"])
        lookup_result = named_struct(
            valid=F.array_size("_valid"), member=F.array_max("_valid")
        )
        return joined_df.select(*df.columns, lookup_result.alias("_found"))


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key_cols: Sequence[str],
    time: Column,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `_found` from the key's latest event at or before `time`, ordering events by `_time` and `_rank`.

    Uses a union and forward fill instead of a range join, so it scales to keys with many rows and many events.
    """
    # Break timestamp ties with a row hash so that tied rows can still be split across range partitions.
    ranked_df = df.withColumns(
        {"_time": time, "_is_row": F.lit(True), "_rank": F.xxhash64(*df.columns)}
    )
    combined_df = ranked_df.unionByName(
        events_df.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    all_keys_df = (
        (df if probe is None else probe)
        .select(*key_cols)
        .unionByName(events_df.select(*key_cols))
    )
    filled_df = with_window_measures(
        combined_df,
        key_cols,
        ["_time", "_is_row", "_rank"],
        {"_last": last_known("_found")},
        all_keys_df,
    )
    return filled_df.filter("_is_row").select(
        *df.columns, F.col("_last").alias("_found")
    )


def _timeline(
    versions_df: DataFrame, key_cols: list[str], surrogate_key: str
) -> DataFrame:
    """Build one event per version start and end, with the valid version count and selected version from then on."""
    versions_df = versions_df.withColumn("version", F.col("member")[surrogate_key])
    boundaries = F.array(
        named_struct(_time=START, step=F.lit(1)),
        named_struct(_time=END, step=F.lit(-1)),
    )
    events_df = versions_df.filter(F.col(START) < F.col(END)).select(
        *key_cols, "version", "member", F.inline(boundaries)
    )
    events_df = with_window_measures(
        events_df,
        key_cols,
        ["_time", "step", "version"],
        {"_rank": position(), "open": sum_before("step")},
    )
    valid_count = F.col("open") + F.col("step")
    events_df, metrics = materialize_and_measure(
        events_df, overlaps=F.count_if(valid_count > 1)
    )
    if metrics["overlaps"]:
        active_df = salted_join(
            _resolve_active_versions(events_df, key_cols),
            versions_df.select("version", "member"),
            ["version"],
        )
        events_df = events_df.drop("member").join(
            active_df, [*key_cols, "_rank"], "left"
        )
    lookup_result = named_struct(
        valid=valid_count, member=F.when(valid_count > 0, F.col("member"))
    )
    timeline_df = events_df.select(
        *key_cols, "_time", "_rank", lookup_result.alias("_found")
    )
    # A sentinel event with a null time sorts first and distinguishes a key with no valid version from an unknown key.
    sentinels_df = versions_df.select(
        *key_cols, named_struct(valid=F.lit(0).cast("bigint")).alias("_found")
    ).distinct()
    return materialize(timeline_df.unionByName(sentinels_df, allowMissingColumns=True))


def _resolve_active_versions(events_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the highest version active at each event, using a segment tree to avoid a range join.

    A version spans the ranks from its start event up to its end event. That range is covered by aligned
    power-of-two blocks, at most two per level. Each block stores its highest version, and each event is
    joined to the one block per level that contains it.
    """

    def get_block_index(rank: Column) -> Column:
        return F.call_function("shiftright", rank, F.col("level"))

    spans_df = events_df.groupBy(*key_cols, "version").agg(
        F.min("_rank").alias("first"), F.max("_rank").alias("stop")
    )
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("stop") - F.col("first"))) - 1)
    first_block = get_block_index(F.col("first") - 1) + 1
    last_block = get_block_index(F.col("stop")) - 1
    blocks_df, metrics = materialize_and_measure(
        spans_df.withColumn("level", F.explode(levels))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(*key_cols, "level", "block")
        .agg(F.max("version").alias("version")),
        top_level=or_default(F.max("level"), 0),
    )
    event_levels_df = events_df.select(
        *key_cols,
        "_rank",
        F.explode(F.sequence(F.lit(0), F.lit(metrics["top_level"]))).alias("level"),
    )
    candidates_df = event_levels_df.withColumn(
        "block", get_block_index(F.col("_rank"))
    ).join(blocks_df, [*key_cols, "level", "block"])
    return candidates_df.groupBy(*key_cols, "_rank").agg(
        F.max("version").alias("version")
    )
