"""Hot key detection and salted joins for skewed data.

Sampling only affects how work is distributed. Results are exact regardless of which hot keys are detected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null
from starwright.operators.sizing import fits_broadcast, is_small, shuffle_partitions

# Minimum number of rows that justifies a separate task.
SPLIT_ROWS_SETTING = "spark.starwright.pieceRows"
DEFAULT_SPLIT_ROWS = 10_000

SAMPLED_ROWS_PER_SPLIT = 20
SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns and the number of splits (salt buckets) for each."""

    key: Sequence[str]
    pieces: Mapping[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key. Never null."""
        return _serialize_key(self.key).isin(list(self.pieces))

    def salt(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Add `salt_column`, which distributes hot-key rows evenly and is 0 for all other rows."""
        # Avoid random salts: a retried task must assign each row the same salt as before. Hashing the
        # partition ID spreads out identical rows.
        hashable_columns = (
            column
            for column, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        salt_value = F.pmod(
            F.hash(*hashable_columns, F.spark_partition_id()), self._own_pieces()
        )
        return rows.withColumn(
            salt_column, F.when(self.is_hot, salt_value).otherwise(0)
        )

    def repeat(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Add `salt_column`, replicating each row once per salt that the other side of the join can have."""
        max_salt = F.when(self.is_joinable, self._own_pieces() - 1).otherwise(0)
        return rows.withColumn(salt_column, F.explode(F.sequence(F.lit(0), max_salt)))

    @property
    def is_joinable(self) -> Column:
        """Whether a row has a hot key with no null key columns."""
        return self.is_hot & all_not_null(self.key)

    def _own_pieces(self) -> Column:
        return F.from_json(F.lit(json.dumps(self.pieces)), "map<string, int>")[
            _serialize_key(self.key)
        ]


class KeySample:
    """Detects hot values for several keys of one table in a single pass, run lazily on first access.

    A value is hot if it would fill over half of an average shuffle partition. Regardless of table size, a key has
    fewer than two such values per partition, and only those are collected to the driver.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = [list(key) for key in keys]

    def hot(self, key: Sequence[str]) -> HotKeys:
        """Return the hot values for one of the sampled keys."""
        key_index = self._keys.index(list(key))
        return HotKeys(
            key,
            {
                value: count
                for (index, value), count in self._pieces.items()
                if index == key_index
            },
        )

    @cached_property
    def _pieces(self) -> dict[tuple[int, str], int]:
        df = self._rows
        if is_small(df):
            return {}
        min_split_rows = int(
            df.sparkSession.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS))
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / min_split_rows)
        num_splits = SPLITS_PER_PARTITION * shuffle_partitions(df) * len(self._keys)
        sample = df.select(*dict.fromkeys(chain(*self._keys))).sample(fraction, seed=1)
        key_values = sample.select(
            F.posexplode(F.array(*map(_serialize_key, self._keys)))
        ).select(F.struct("*").alias("value"))
        counts = dict(
            key_values.rollup("value")
            .count()
            .orderBy(F.desc("count"))
            .take(num_splits // 2 + 1)
        )
        split_size = max(min_split_rows * fraction, counts.pop(None, 0) / num_splits)
        return {
            tuple(value): math.ceil(count / split_size)
            for value, count in counts.items()
            if count > 2 * split_size
        }


def find_hot_keys(rows: DataFrame | KeySample, key: Sequence[str]) -> HotKeys:
    """Find the hot values of `key` by sampling a DataFrame or reusing a shared `KeySample`."""
    return (rows if isinstance(rows, KeySample) else KeySample(rows, key)).hot(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    probe: DataFrame | KeySample | None = None,
    join: Callable[[DataFrame, DataFrame, list[str], str], DataFrame] | None = None,
) -> DataFrame:
    """Join two DataFrames, salting hot keys to handle skew in `left`. Supports any join type.

    Only the hot-key rows of `right` are replicated per salt. Salting is skipped if Spark can use a broadcast
    join. If `left` is expensive to compute, pass its upstream table as `probe` to detect hot keys there
    instead; right and full joins always sample `left`.
    Pass `join` to use a custom function in place of `DataFrame.join`.
    """
    key = list(key)
    preserves_right = how in ("right", "full")
    join = join or type(left).join
    if how != "full" and fits_broadcast(left if preserves_right else right):
        return join(left, right, key, how)
    hot_keys = find_hot_keys(left if probe is None or preserves_right else probe, key)
    if not hot_keys:
        return join(left, right, key, how)
    salted = hot_keys.salt(left, "_salt").withColumn("_in_left", F.lit(True))
    joined = join(salted, hot_keys.repeat(right, "_salt"), [*key, "_salt"], how)
    if preserves_right:
        # Hot keys always exist in `left`, so a replica with no match for its salt is not a true unmatched row.
        joined = joined.filter(F.col("_in_left") | ~hot_keys.is_joinable)
    return joined.drop("_salt", "_in_left")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to handle skew on either or both sides."""
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    salt_columns = []
    if left_hot_keys:
        left = left_hot_keys.salt(left, "_left_salt")
        right = left_hot_keys.repeat(right, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_keys:
        left = right_hot_keys.repeat(left, "_right_salt")
        right = right_hot_keys.salt(right, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*key, *salt_columns]).drop(*salt_columns)


def apply_per_key(
    rows: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key `transform` that would otherwise shuffle more data than its input.

    Non-hot rows are repartitioned by key first, so `transform` needs no shuffle. Hot-key rows are transformed
    separately without repartitioning.
    """
    hot_keys = find_hot_keys(rows, key)
    non_hot_result = transform(
        rows.filter(~hot_keys.is_hot).repartition(shuffle_partitions(rows), *key)
    )
    return (
        non_hot_result.union(transform(rows.filter(hot_keys.is_hot)))
        if hot_keys
        else non_hot_result
    )


def _serialize_key(key: Sequence[str]) -> Column:
    # Length-prefix each value so that distinct keys, including those with nulls, never collide.
    values = (F.col(name).cast("string") for name in key)
    return F.concat_ws(
        "|",
        *(
            F.concat_ws(":", F.octet_length(value).cast("string"), value)
            for value in values
        ),
    )
