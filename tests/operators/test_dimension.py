"""Tests for SCD merge rules and for equivalence between replay and sequential batch loads."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starwright.functions.times import OPEN_END, moment
from starwright.operators.actions import ActionCounts
from starwright.operators.dimension import merge_dimension
from starwright.operators.replay import replay_loads
from starwright.operators.specs import (
    CURRENT,
    END,
    LOADED,
    START,
    UPDATED,
    DimensionSpec,
)
from starwright.plans.ledger import ACCOUNTS, DIM_ACCOUNT, get_latest_accounts
from starwright.sources.schemas import ACCOUNT_FEED, CHANGE_ID
from starwright.storage.scratch import materialize
from tests.support.frames import collect_sorted_tuples

SPEC = DimensionSpec(
    name="dim_shop",
    key="shop_key",
    natural_key={"code": "string"},
    type1={"name": "string"},
    type2={"zone": "int"},
)
MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 6, day) for day in (2, 3, 4))


def load(dimension_df, rows, load_time, keep_history=True):
    source_df = SPEC.with_hashes(
        dimension_df.sparkSession.createDataFrame(
            rows, "code string, name string, zone int"
        )
    )
    merged_df, counts = merge_dimension(
        dimension_df, source_df, SPEC, load_time, keep_history
    )
    return materialize(merged_df), counts


def get_versions(dimension_df, code):
    return collect_sorted_tuples(
        dimension_df.filter(F.col("code") == code),
        START,
        END,
        CURRENT,
        "name",
        "zone",
        UPDATED,
        LOADED,
    )


@pytest.fixture(scope="module")
def shops(spark):
    """Return a dimension where shop 'a' has an expired and a current version, and shop 'b' has one version."""
    initial_df, _ = load(
        SPEC.table.empty(spark), [("a", "Old", 1), ("b", "Other", 1)], MONDAY
    )
    return load(initial_df, [("a", "Old", 2)], TUESDAY)[0]


def test_keys_are_dense_and_unknown_member_is_added_once(shops):
    assert collect_sorted_tuples(shops, "shop_key") == [(-1,), (1,), (2,), (3,)]
    assert get_versions(shops, "unknown") == [
        (MONDAY, OPEN_END, True, "unknown", -1, MONDAY, MONDAY)
    ]


def test_applies_type1_and_type2_changes_in_one_load(shops):
    merged_df, counts = load(shops, [("a", "New", 3)], WEDNESDAY)
    assert get_versions(merged_df, "a") == [
        (MONDAY, TUESDAY, False, "New", 1, WEDNESDAY, MONDAY),
        (TUESDAY, WEDNESDAY, False, "New", 2, WEDNESDAY, TUESDAY),
        (WEDNESDAY, OPEN_END, True, "New", 3, WEDNESDAY, WEDNESDAY),
    ]
    assert get_versions(merged_df, "b") == get_versions(shops, "b")
    assert counts == ActionCounts(inserted=1, updated=3)


@pytest.mark.parametrize(("zone", "keep_history"), [(2, True), (9, False)])
def test_rerun_and_untracked_change_are_no_ops(shops, zone, keep_history):
    merged_df, counts = load(shops, [("a", "Old", zone)], WEDNESDAY, keep_history)
    assert (collect_sorted_tuples(merged_df), counts) == (
        collect_sorted_tuples(shops),
        ActionCounts(),
    )


def test_key_without_current_version_gets_type1_update_but_stays_expired(shops):
    merged_df, counts = load(
        shops.filter("shop_key != 3"), [("a", "New", 3)], WEDNESDAY
    )
    assert get_versions(merged_df, "a") == [
        (MONDAY, TUESDAY, False, "New", 1, WEDNESDAY, MONDAY)
    ]
    assert counts == ActionCounts(updated=1)


def test_restored_unknown_member_does_not_match_source_row_with_same_natural_key(shops):
    merged_df, counts = load(
        shops.filter("shop_key != -1"), [("unknown", "Real", 5)], WEDNESDAY
    )
    unknown_code_rows = collect_sorted_tuples(
        merged_df.filter("code = 'unknown'"), "shop_key", "name", CURRENT
    )
    assert (unknown_code_rows, counts) == (
        [(-1, "unknown", True), (4, "Real", True)],
        ActionCounts(inserted=1),
    )


def test_replay_matches_sequential_batch_loads(spark, awkward_dir, either_size):
    load_times = [MONDAY + timedelta(days=offset) for offset in range(4)]
    load_time_col = F.array(*map(moment, load_times))[
        F.col(CHANGE_ID) % len(load_times)
    ]
    feed_df = ACCOUNT_FEED.read(spark, awkward_dir).withColumn(LOADED, load_time_col)
    batches_df = materialize(get_latest_accounts(feed_df, per=[LOADED]))
    sequential_df = DIM_ACCOUNT.read(spark, awkward_dir)
    replayed_df, counts_df = replay_loads(sequential_df, batches_df, ACCOUNTS, MONDAY)

    expected_counts = []
    for load_time in load_times:
        merged_df, batch_counts = merge_dimension(
            sequential_df,
            batches_df.filter(F.col(LOADED) == moment(load_time)),
            ACCOUNTS,
            load_time,
        )
        sequential_df = materialize(merged_df)
        expected_counts.append((load_time, batch_counts.inserted, batch_counts.updated))
    assert collect_sorted_tuples(counts_df) == expected_counts
    assert collect_sorted_tuples(
        replayed_df.drop(ACCOUNTS.key)
    ) == collect_sorted_tuples(sequential_df.drop(ACCOUNTS.key))
    assert collect_sorted_tuples(replayed_df, ACCOUNTS.key) == collect_sorted_tuples(
        sequential_df, ACCOUNTS.key
    )
