"""Tests for surrogate key lookups against a brute-force scan of all dimension versions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest

from starwright.operators.lookup import (
    MAX_SHORT_HISTORY_VERSIONS,
    VersionLookup,
    lookup_current,
)
from starwright.operators.specs import CURRENT, END, START, DimensionSpec
from tests.support.frames import collect_sorted_tuples

SPEC = DimensionSpec(
    name="dim_thing",
    key="thing_key",
    natural_key={"code": "string"},
    type2={"size": "int"},
)
VERSIONS_DDL = f"thing_key long, code string, size int, {START} timestamp_ntz, {END} timestamp_ntz, {CURRENT} boolean"


def day(number):
    return datetime(2025, 1, 1) + timedelta(days=number)


def faulty_history(draw, code, count, first_key):
    start_days = [draw.randrange(300) for _ in range(count)]
    return [
        (
            key,
            code,
            key % 7,
            day(start),
            day(start + draw.choice([-1, 0, 1, 2, 5, 40])),
            draw.random() < 0.3,
        )
        for key, start in enumerate(start_days, first_key)
    ]


def history_with_gaps(draw, code, count, first_key):
    return [
        (first_key + i, code, i, day(3 * i), day(3 * i + draw.choice([2, 3])), False)
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("history", "length"),
    [
        (faulty_history, 9),
        (faulty_history, MAX_SHORT_HISTORY_VERSIONS + 30),
        (history_with_gaps, MAX_SHORT_HISTORY_VERSIONS + 30),
    ],
)
def test_as_of_and_next_after_match_brute_force(spark, either_size, history, length):
    rng = random.Random(length)
    versions = history(rng, "long", length, 100) + history(rng, "short", 5, 1)
    event_times = [None, *map(day, range(-2, 345))]
    events = list(product(["long", "short", "absent", None], event_times))
    lookup = VersionLookup(
        spark.createDataFrame(versions, VERSIONS_DDL), SPEC, ["size"]
    )
    events_df = spark.createDataFrame(events, "code string, at timestamp_ntz")

    as_of_rows = lookup.as_of(events_df, "at").collect()
    assert Counter(row[:2] for row in as_of_rows) == Counter(events)
    for code, event_time, *actual in as_of_rows:
        code_versions = [version for version in versions if version[1] == code]
        valid_versions = [
            (key, size)
            for key, _, size, start, end, _ in code_versions
            if event_time and start <= event_time < end
        ]
        assert actual == [
            *max(valid_versions, default=(-1, None)),
            len(valid_versions) if code_versions else None,
        ]

    for code, event_time, key in lookup.next_after(events_df.dropna(), "at").collect():
        later_versions = [
            (start, -version_key)
            for version_key, version_code, _, start, *_ in versions
            if version_code == code and start > event_time
        ]
        assert key == (-min(later_versions)[1] if later_versions else -1)


def test_multiple_current_versions_do_not_cause_join_fanout(spark):
    versions = [(1, "a", True), (2, "a", True), (3, "a", False), (4, "closed", False)]
    dimension_df = spark.createDataFrame(
        versions, f"thing_key long, code string, {CURRENT} boolean"
    )
    df = spark.createDataFrame([("a",), ("closed",), (None,)], "code string")
    assert collect_sorted_tuples(lookup_current(df, dimension_df, SPEC)) == [
        (None, -1, 0),
        ("a", 2, 2),
        ("closed", -1, 0),
    ]
