"""Tests for upserts and snapshot diffs under each merge strategy."""

from __future__ import annotations

import pytest

from starwright.operators.actions import INSERT, UPDATE
from starwright.operators.staging import snapshot_diff, upsert
from starwright.storage.scratch import materialize
from tests.support.frames import collect_sorted_tuples

SCHEMA = "id int, note string, version int"


@pytest.fixture(params=["small", "huge", "large_target"])
def tables(spark, request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")

    def build_tables(target_rows, source_rows, schema=SCHEMA):
        target, source = (
            spark.createDataFrame(rows, schema).coalesce(1)
            for rows in (target_rows, source_rows)
        )
        # Spark has no size statistics showing that a table is small until it is materialized.
        return (
            target if request.param == "large_target" else materialize(target)
        ), materialize(source)

    return build_tables


@pytest.mark.parametrize(
    ("version", "third"),
    [(None, (3, "stale", 4, UPDATE)), ("version", (3, "c", 5, None))],
)
def test_upsert_overwrites_whole_rows_and_deletes_nothing(tables, version, third):
    target, source = tables(
        [(1, "a", 5), (2, "b", 5), (3, "c", 5)],
        [(2, None, 6), (3, "stale", 4), (4, "d", 1)],
    )
    merged_df = upsert(target, source, ["id"], version)
    assert collect_sorted_tuples(merged_df) == [
        (1, "a", 5, None),
        (2, None, 6, UPDATE),
        third,
        (4, "d", 1, INSERT),
    ]


def test_upsert_with_only_key_columns(tables):
    merged_df = upsert(*tables([(1,), (2,)], [(2,), (3,)], "id int"), ["id"])
    assert collect_sorted_tuples(merged_df) == [(1, None), (2, UPDATE), (3, INSERT)]


def test_snapshot_diff_distinguishes_null_from_empty_string(tables):
    before = [(1, None, None), (2, None, 1), (3, "gone", 1)]
    after = [(1, None, None), (2, "", None), (4, None, None)]
    assert collect_sorted_tuples(snapshot_diff(*tables(before, after), ["id"])) == [
        (2, "changed", "note,version"),
        (3, "missing", None),
        (4, "inserted", None),
    ]
