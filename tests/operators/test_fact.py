"""Tests for fact table merges and their physical plans."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starwright.operators.actions import ACTION_COLUMN, INSERT, UPDATE, ActionCounts
from starwright.operators.constraints import repeated_keys
from starwright.operators.fact import merge_fact, plan_fact_changes
from starwright.operators.specs import LOADED, UPDATED, FactSpec
from starwright.plans.ledger import (
    ENTRIES,
    FACT_ENTRY,
    get_valid_line_changes,
    get_latest_hashed_lines,
)
from starwright.sources.schemas import ENTRY_FEED
from starwright.storage.loading import bucket_fact, load_fact
from starwright.storage.scratch import materialize
from tests.support.frames import (
    get_physical_plan,
    count_shuffles,
    collect_sorted_tuples,
)
from tests.support.session import settings

SPEC = FactSpec(
    name="fact_sale",
    key="sale_key",
    natural_key={"receipt": "bigint"},
    values={"amount": "int", "shop_key": "bigint"},
    derived=("shop_key",),
)
MONDAY = datetime(2025, 6, 2)
TUESDAY = datetime(2025, 6, 3)


def sales(spark, rows):
    source_df = spark.createDataFrame(rows, "receipt long, amount int, shop_key long")
    return SPEC.with_hashes(materialize(source_df.coalesce(1)))


@pytest.fixture
def stored(spark):
    source_df = sales(spark, [(1, 10, 7), (2, 20, 7), (3, 30, 7)])
    return materialize(
        SPEC.table.conform(merge_fact(SPEC.table.empty(spark), source_df, SPEC, MONDAY))
    )


@pytest.fixture
def large_target(spark):
    """Set the broadcast threshold so the test sources fit but the fact tables, which also store hashes, do not."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2600"}):
        yield


@pytest.mark.parametrize("circumstances", ["spark", "as_if_huge", "large_target"])
def test_updates_only_rows_with_changed_values(spark, stored, request, circumstances):
    request.getfixturevalue(circumstances)
    merged_df = materialize(
        merge_fact(
            stored, sales(spark, [(2, 20, 8), (3, 31, 8), (4, 40, 8)]), SPEC, TUESDAY
        )
    )
    assert collect_sorted_tuples(
        merged_df, "receipt", "amount", "shop_key", LOADED, UPDATED, ACTION_COLUMN
    ) == [
        (1, 10, 7, MONDAY, MONDAY, None),
        (2, 20, 7, MONDAY, MONDAY, None),
        (3, 31, 8, MONDAY, TUESDAY, UPDATE),
        (4, 40, 8, TUESDAY, TUESDAY, INSERT),
    ]
    *existing_keys, (_, inserted_receipt) = collect_sorted_tuples(
        merged_df, "sale_key", "receipt"
    )
    assert (existing_keys, inserted_receipt) == (
        collect_sorted_tuples(stored, "sale_key", "receipt"),
        4,
    )


def test_small_source_merge_does_not_shuffle_unmatched_target_rows(
    spark, stored, large_target
):
    source_df = sales(spark, [(3, 31, 8)])
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        plan_fact_changes(stored, source_df, SPEC, TUESDAY)
    )
    assert count_shuffles(merge_fact(stored, source_df, SPEC, TUESDAY)) == 0


def test_deduplicate_and_merge_shuffles_each_side_once(spark, sample_dir):
    changes_df = get_valid_line_changes(ENTRY_FEED.read(spark, sample_dir)).withColumn(
        "account_key", F.lit(-1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        planned_df = plan_fact_changes(
            FACT_ENTRY.read(spark, sample_dir),
            get_latest_hashed_lines(changes_df),
            ENTRIES,
            TUESDAY,
        )
        assert count_shuffles(planned_df) == 2


@pytest.mark.parametrize("circumstances", ["as_if_huge", "large_target"])
def test_bucketed_fact_keeps_bucketing_and_is_not_shuffled(
    spark, warehouse, request, circumstances
):
    request.getfixturevalue(circumstances)
    bucket_fact(warehouse, SPEC.table, 12)
    counts = []
    for batch_index, receipts in enumerate([range(300), range(200, 400)]):
        with warehouse.transaction() as transaction:
            counts.append(
                load_fact(
                    transaction,
                    SPEC,
                    sales(spark, [(receipt, batch_index, 7) for receipt in receipts]),
                    MONDAY,
                )
            )

    fact_df = warehouse.read(SPEC.table)
    assert counts == [ActionCounts(300, 0), ActionCounts(100, 100)]
    assert collect_sorted_tuples(fact_df, "receipt", "amount") == [
        (receipt, int(receipt >= 200)) for receipt in range(400)
    ]
    assert repeated_keys(fact_df, [SPEC.key]).isEmpty()
    assert len(fact_df.inputFiles()) <= 2 * 12
    assert (
        count_shuffles(
            plan_fact_changes(fact_df, sales(spark, [(1, 5, 7)]), SPEC, TUESDAY)
        )
        == 1
    )
