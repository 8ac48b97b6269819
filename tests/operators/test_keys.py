"""Tests for surrogate key allocation and the unknown member."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starwright.functions.hashing import row_hash
from starwright.operators.actions import (
    ACTION_COLUMN,
    INSERT,
    ActionCounts,
    count_actions,
)
from starwright.operators.keys import (
    allocate_keys,
    fill_missing_keys,
    get_max_key,
    with_unknown_member,
)
from starwright.sources.table import Table
from tests.support.awkward import digest
from tests.support.frames import get_physical_plan, collect_sorted_tuples


def test_allocated_keys_are_dense_and_independent_of_input_order(spark):
    df = spark.range(2000)
    keyed_df, repartitioned_keyed_df = (
        allocate_keys(input_df, "key", 40, row_hash("id"))
        for input_df in (df, df.repartition(5))
    )
    assert collect_sorted_tuples(keyed_df, "key", "id") == list(
        enumerate(sorted(range(2000), key=digest), 41)
    )
    assert collect_sorted_tuples(keyed_df) == collect_sorted_tuples(
        repartitioned_keyed_df
    )
    assert "SinglePartition" not in get_physical_plan(keyed_df)


@pytest.mark.parametrize("tasks", [1, 8, 64])
def test_filled_keys_continue_sequence_for_any_partition_count(spark, tasks):
    df = spark.range(1, 601, numPartitions=tasks).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    key_by_id = dict(collect_sorted_tuples(fill_missing_keys(df, "key", 600)))
    assert sorted(key_by_id.values()) == [*range(2, 601, 2), *range(601, 901)]
    assert all(
        key == row_id if row_id % 2 == 0 else key > 600
        for row_id, key in key_by_id.items()
    )


def test_keys_and_counts_are_correct_after_task_retries(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    table = Table("core/numbers", id="bigint", key="bigint")
    flaky_df = spark.range(4000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    inserts_df = flaky_df.withColumns(
        {"key": F.lit(None).cast("long"), ACTION_COLUMN: F.lit(INSERT)}
    )
    with warehouse.transaction() as transaction:
        counts = count_actions(
            inserts_df,
            lambda df: transaction.replace(table, fill_missing_keys(df, "key", 0)),
        )
    assert counts == ActionCounts(inserted=4000)
    assert tuple(
        warehouse.read(table).agg(F.count("*"), F.count_distinct("key")).first()
    ) == (4000, 4000)


def test_max_key_is_zero_when_no_key_is_positive(spark):
    assert get_max_key(spark.range(-5, 0), "id") == 0
    assert get_max_key(spark.range(-5, 9), "id") == 8


def test_unknown_member_is_reset_to_schema_derived_defaults(spark):
    schema = "key int, name string, price decimal(5,2), open boolean, since date, tags array<string>"
    regular_row = (1, None, None, True, None, None)
    edited_unknown_row = (-1, "edited", None, True, None, ["x"])
    result_df = with_unknown_member(
        spark.createDataFrame([regular_row, edited_unknown_row], schema), "key"
    )
    assert collect_sorted_tuples(result_df) == [
        (-1, "unknown", Decimal(-1), False, date(1900, 1, 1), None),
        regular_row,
    ]
    assert collect_sorted_tuples(
        with_unknown_member(result_df, "key")
    ) == collect_sorted_tuples(result_df)
