"""Tests for Hilbert curve continuity, shard balance and file pruning."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starwright.llm.queries import document_shards
from starwright.llm.sharding import assign_shards, hilbert_index, write_shards
from starwright.llm.tables import DOCUMENTS
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    with_clashing_columns,
)
from tests.support.frames import max_partition_fraction, collect_sorted_tuples


def assert_contiguous_shards(sharded_df, *order_cols):
    rows = collect_sorted_tuples(
        sharded_df, "shard", "slot", "curve_index", *order_cols
    )
    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert all(prev_row[2:] <= row[2:] for prev_row, row in pairwise(rows))
    return shard_sizes


@pytest.mark.parametrize(
    ("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coord_cols = [
        (F.shiftright("id", axis * bits) % 2**bits).alias(f"x{axis}")
        for axis in range(axes)
    ]
    path = collect_sorted_tuples(
        spark.range(2 ** (axes * bits)), hilbert_index(coord_cols, bits), *coord_cols
    )
    assert [index for index, *_ in path] == list(range(len(path)))
    assert {
        sum(abs(a - b) for a, b in zip(prev_row[1:], row[1:], strict=True))
        for prev_row, row in pairwise(path)
    } == {1}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(2)
    df = create_stored_df(
        spark,
        [(rng.expovariate(1), f"{rng.random():.4f}") for _ in range(6400)],
        "x double, y string",
    )
    shard_stats_df = write_shards(
        assign_shards(df, ["x", "y"], 64), str(tmp_path / "shards"), ["x", "y"]
    )
    assert collect_sorted_tuples(shard_stats_df, "shard", "rows") == [
        (shard, 100) for shard in range(64)
    ]
    for condition in (
        "0.3 BETWEEN least.x AND greatest.x",
        "'0.8' BETWEEN least.y AND greatest.y",
    ):
        assert shard_stats_df.filter(condition).count() <= 16


def test_skewed_cell_is_split_across_partitions_and_shards(spark, as_if_huge):
    df = spark.range(3001, numPartitions=12).selectExpr("if(id % 2 = 0, 7, id) AS x")
    sharded_df = assign_shards(df, ["x"], 40)
    assert set(assert_contiguous_shards(sharded_df).values()) == {75, 76}
    assert max_partition_fraction(sharded_df) < 0.3


def test_shard_weights_are_within_one_row_of_mean(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 9 AS x", "if(id % 50 = 0, NULL, id % 700) AS bytes"
    )
    sharded_df = assign_shards(df, ["x", "bytes"], 12, ["id"], weight="bytes")
    assert len(assert_contiguous_shards(sharded_df, "id")) == 12
    shard_sizes = [
        size
        for _, size in sharded_df.groupBy("shard")
        .agg(F.sum(F.greatest("bytes", F.lit(1))))
        .collect()
    ]
    assert all(abs(size - sum(shard_sizes) / 12) <= 700 for size in shard_sizes)


def test_assign_shards_handles_edge_cases(spark):
    df = create_stored_df(
        spark,
        [(None, None), ("", None), ("", None), ("z" * 100_000, None)],
        "name string, size int",
    )
    sharded_df = assign_shards(
        with_clashing_columns(df, "shard", "place", "weight", "value"),
        ["name", "size"],
        9,
    )
    assert set(assert_contiguous_shards(sharded_df).values()) == {1}
    assert_columns_preserved(sharded_df, "place", "weight", "value")
    assert assign_shards(df.limit(0), ["name"], 9).collect() == []


def test_sample_documents_split_evenly_into_forty_shards(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    docs = collect_sorted_tuples(
        DOCUMENTS.read(spark, sample_dir), "doc_id", F.col("text").cast("binary")
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in docs
    ]
    assert assert_contiguous_shards(
        sharded_df, "text_crc32", "doc_id"
    ) == dict.fromkeys(range(40), len(docs) / 40)
