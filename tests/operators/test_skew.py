"""Tests that hot keys are detected and salted without changing query results."""

from __future__ import annotations

import re

import pytest

from starwright.operators.dedup import get_latest_records
from starwright.operators.sizing import (
    fits_broadcast,
    ensure_parallelism,
    ensure_scan_parallelism,
)
from starwright.operators.skew import (
    KeySample,
    find_hot_keys,
    salted_join,
    salted_many_to_many_join,
)
from starwright.sources.schemas import FILE_ARRIVALS
from starwright.storage.scratch import materialize
from tests.support.frames import (
    max_partition_fraction,
    get_physical_plan,
    count_shuffles,
    collect_sorted_tuples,
)
from tests.support.session import settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one key and a sixth have a null key."""
    return spark.range(1200).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"
    )


@pytest.fixture
def partners(spark):
    rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-5, "e")]
    return spark.createDataFrame(rows, "key int, label string")


def test_find_hot_keys_flags_only_skewed_keys(lopsided, as_if_huge):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert collect_sorted_tuples(
        lopsided.filter(hot_keys.is_hot).select("key").distinct()
    ) == [(None,), (0,)]


def test_key_sample_supports_multiple_keys_and_replicates_by_frequency(
    spark, as_if_huge
):
    df = spark.range(3200).selectExpr(
        "id", "CASE WHEN id < 1600 THEN 0 WHEN id < 2000 THEN 1 ELSE id END AS key"
    )
    sample = KeySample(df, ["id"], ["key"])
    assert not sample.hot(["id"])
    replicated_df = sample.hot(["key"]).repeat(spark.range(3).toDF("key"), "salt")
    assert collect_sorted_tuples(replicated_df.groupBy("key").count()) == [
        (0, 16),
        (1, 4),
        (2, 1),
    ]


def test_composite_keys_containing_delimiters_do_not_collide(spark, as_if_huge):
    similar_keys = [("a", "b|c"), ("a|b|c", None), (None, "a|b|c"), ("3:a|b|1:c", None)]
    df = spark.createDataFrame(
        [("a|b", "c")] * 50 + similar_keys, "one string, two string"
    )
    assert df.filter(find_hot_keys(df, ["one", "two"]).is_hot).count() == 50


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_unsalted_join(lopsided, partners, as_if_huge, how):
    assert collect_sorted_tuples(
        salted_join(lopsided, partners, ["key"], how)
    ) == collect_sorted_tuples(lopsided.join(partners, "key", how))


def test_salted_join_splits_hot_keys_across_partitions(lopsided, partners, as_if_huge):
    assert max_partition_fraction(lopsided.join(partners, "key", "left")) >= 0.5
    assert (
        max_partition_fraction(salted_join(lopsided, partners, ["key"], "left")) < 0.3
    )


def test_many_to_many_join_with_both_sides_skewed(lopsided, as_if_huge):
    left = lopsided.filter("id < 150")
    right = lopsided.filter("id < 90").withColumnRenamed("id", "other")
    assert collect_sorted_tuples(
        salted_many_to_many_join(left, right, ["key"])
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_get_latest_records_reduces_each_key_before_shuffle(lopsided):
    latest_df = get_latest_records(lopsided, ["key"], ["id"])
    assert re.search(r"row_number\(\), 1, Partial", get_physical_plan(latest_df))
    assert collect_sorted_tuples(latest_df.filter("key = 0 OR key IS NULL")) == [
        (1195, None),
        (1197, 0),
    ]


def test_ensure_parallelism_repartitions_only_underpartitioned_input(
    spark, large_sample_dir
):
    arrivals = FILE_ARRIVALS.read(spark, large_sample_dir)
    assert max_partition_fraction(arrivals) == 1
    assert max_partition_fraction(ensure_parallelism(arrivals)) < 0.2
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert count_shuffles(ensure_parallelism(arrivals)) == 0


def test_ensure_scan_parallelism_skips_shuffle_with_one_file_per_core(
    spark, large_sample_dir
):
    repartitioned_df = ensure_scan_parallelism(
        FILE_ARRIVALS.read(spark, large_sample_dir)
    )
    materialized_df = ensure_scan_parallelism(materialize(repartitioned_df))
    assert (count_shuffles(repartitioned_df), count_shuffles(materialized_df)) == (1, 0)
    assert max_partition_fraction(materialized_df) < 0.2


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("10MB", True), ("10485760", True), ("1k", False), ("-1", False)],
)
def test_fits_broadcast_respects_session_threshold(
    spark, lopsided, partners, as_if_huge, threshold, fits
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast(materialize(lopsided)) == fits
    assert not fits_broadcast(
        lopsided.join(partners, "key")
    ), "Spark does not know the size of `partners`"
