"""Tests for sliced window functions against a plain Python reference computed over each full group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starwright.operators.ordered import (
    final,
    following,
    last_known,
    max_before,
    with_window_measures,
    position,
    previous,
    sum_before,
    trailing,
)
from tests.support.frames import max_partition_fraction


def test_window_measures_match_reference_implementation(spark, either_size):
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, None, *"abcdefghijklmnopq"]
    rows = [
        (rng.choice(keys), rng.randrange(20), row_id, rng.randrange(100))
        for row_id in range(900)
    ]
    measures = {
        "position": position(),
        "sum_before": sum_before("value"),
        "max_before": max_before("value"),
        "previous": previous("value"),
        "following": following("value"),
        "last_known": last_known(F.when(F.col("value") < 2, F.col("value"))),
        "final": final("value"),
        "trailing": trailing("value", 70),
    }
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    actual = {
        row.id: tuple(row)[4:]
        for row in with_window_measures(df, ["key"], ["time", "id"], measures).collect()
    }

    expected = {}
    for key in set(keys):
        group = sorted(row[1:] for row in rows if row[0] == key)
        values = [value for *_, value in group]
        for i, (_, row_id, value) in enumerate(group):
            before, after = values[:i], values[i + 1 :]
            expected[row_id] = (
                i + 1,
                sum(before),
                max(before, default=None),
                before[-1] if before else None,
                after[0] if after else None,
                next(
                    (
                        candidate
                        for candidate in reversed([*before, value])
                        if candidate < 2
                    ),
                    None,
                ),
                values[-1],
                before[-70:],
            )
    assert actual == expected


def test_window_over_skewed_key_is_split_across_partitions(spark, as_if_huge):
    df = spark.range(3000).selectExpr("id", "'all' AS key")
    numbered_df = with_window_measures(df, ["key"], ["id"], {"place": position()})
    assert max_partition_fraction(numbered_df.filter("place = id + 1")) < 0.35
