"""Tests for exact and approximate vector search against a brute-force baseline."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.catalog import get_reference_sql
from starwright.llm.centroids import CentroidGraph, l2_normalize
from starwright.llm.cover_tree import CoverTree, dual_tree_search
from starwright.llm.exact_search import exact_top_k
from starwright.llm.posting_lists import approximate_top_k, build_index, tune_ratio
from starwright.llm.queries import approximate_neighbours, exact_neighbours
from starwright.llm.tables import EMBEDDINGS
from starwright.llm.vectors import TopKCollector
from tests.llm.samples import create_stored_df, with_clashing_columns
from tests.support.comparison import assert_matches_sql
from tests.support.frames import collect_sorted_tuples

INVALID_VECTORS = [
    (None, [9.0, 9.0]),
    (10, None),
    (11, [None, 1.0]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
]


def generate_clustered_vectors(num_vectors, width, num_clusters, seed=0):
    rng = np.random.default_rng(seed)
    return 6 * rng.normal(size=(num_clusters, width))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(size=(num_vectors, width))


def brute_force_knn(vectors, queries, k):
    rows = []
    for query_id in queries:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def table(spark, vectors):
    element_type = "bigint" if vectors.dtype.kind == "i" else "double"
    return create_stored_df(
        spark,
        list(enumerate(vectors.tolist())),
        f"vec_id long, embedding array<{element_type}>",
    )


@pytest.fixture
def small_blocks():
    with patch.multiple("starwright.llm.vectors", BLOCK_ROWS=700, BLOCK_QUERIES=40):
        yield


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = generate_clustered_vectors(2000, 5, 30)
    queue = [CoverTree(points, leaf_size=8)]
    for node in queue:
        assert np.linalg.norm(
            points[node.members] - node.point, axis=1
        ).max() == pytest.approx(node.radius)
        if children := node.children:
            assert children[0].centre == node.centre
            assert sorted(
                np.concatenate([child.members for child in children])
            ) == sorted(node.members)
            min_separation = min(
                np.linalg.norm(a.point - b.point)
                for a in children
                for b in children
                if a is not b
            )
            assert max(child.radius for child in children) <= min_separation
            queue += children


def test_dual_tree_search_prunes_most_pairs_of_clustered_vectors():
    vectors = generate_clustered_vectors(30_000, 4, 40)
    arrow_table = pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    collector = TopKCollector(arrow_table[:300], arrow_table, 4, k=5)
    with patch.object(collector, "offer", wraps=collector.offer) as offer_spy:
        dual_tree_search(collector)
    assert sum(
        len(call.args[0]) * len(call.args[1]) for call in offer_spy.call_args_list
    ) < 0.2 * 300 * len(vectors)
    assert collector.settle()[1].tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_knn(vectors, range(300), 5)
    ]


@pytest.mark.parametrize("kind", ["doubles", "ties", "beyond doubles"])
def test_exact_search_matches_brute_force_with_many_cells_and_duplicates(
    spark, small_blocks, kind
):
    vectors = generate_clustered_vectors(3000, 6, 12)
    vectors[::3] = vectors[0]
    if kind != "doubles":
        vectors = (
            (vectors / 4).astype(int) if kind == "ties" else vectors.astype(int) + 2**29
        )
    df = table(spark, vectors)
    result_df = exact_top_k(df.filter("vec_id % 20 = 0"), df, 7, cell_rows=200)
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        vectors, range(0, 3000, 20), 7
    )


def test_exact_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [5.0]),
        (3, []),
        (4, [0.0, -1.0]),
    ]
    df = with_clashing_columns(
        create_stored_df(spark, valid_rows + INVALID_VECTORS, EMBEDDINGS.ddl),
        "id",
        "vector",
        "score",
        "cell",
    )
    assert collect_sorted_tuples(
        exact_top_k(
            df.filter("vec_id IS DISTINCT FROM 2 AND vec_id IS DISTINCT FROM 4"), df, 5
        )
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 4, 0.0)],
    ]
    assert (
        exact_top_k(df.limit(0), df, 5).collect()
        == exact_top_k(df, df.limit(0), 5).collect()
        == []
    )


def test_centroid_graph_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(3000, 8)))
    points = l2_normalize(rng.normal(size=(200, 8)))
    candidates = CentroidGraph(centroids).search(points)
    assert (
        candidates.centroid[candidates.within(1.0)]
        == (points @ centroids.T).argmax(axis=1)
    ).mean() > 0.98


def test_posting_lists_are_balanced_and_replicate_boundary_vectors(spark):
    index = build_index(
        table(spark, l2_normalize(np.random.default_rng(2).normal(size=(5000, 6))))
    )
    assert (index.router.residents.sum(), len(index.router.residents)) == (5000, 50)
    assert index.router.residents.max() < 170
    assert 1.1 < index.postings.rows.agg(F.avg(F.size("lists"))).first()[0] < 2
    probed_lists = index.router.lists_for(
        index.postings.sample(100)["vector"], ratio=1.3, k=10
    )
    assert len(probed_lists.values) < 0.1 * 50 * len(probed_lists)


@pytest.mark.parametrize("kind", ["clusters", "no structure", "uneven norms", "copies"])
def test_approximate_search_meets_recall_target(spark, small_blocks, kind):
    rng = np.random.default_rng(3)
    vectors = (
        generate_clustered_vectors(4000, 24, 25)
        if kind == "clusters"
        else l2_normalize(rng.normal(size=(4000, 24)))
    )
    if kind == "uneven norms":
        vectors *= rng.lognormal(size=(4000, 1))
    if kind == "copies":
        vectors[::3] = vectors[0]
    df = table(spark, vectors)
    with patch("starwright.llm.posting_lists.CELL_POSTINGS", 1500):
        index = build_index(df)
        queries_df = df.filter("vec_id % 10 = 0")
    actual = collect_sorted_tuples(
        approximate_top_k(
            index,
            queries_df,
            10,
            tune_ratio(index, queries_df, 10, max_sample=150).ratio,
        )
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 4000, 10) for rank in range(1, 11)
    ]
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 10), 10)) >= 0.9


def test_short_posting_lists_fall_back_to_next_nearest_lists(spark):
    df = table(spark, generate_clustered_vectors(60, 3, 20))
    assert (
        approximate_top_k(build_index(df, list_rows=2), df, 25, ratio=1.0).count()
        == 60 * 25
    )


def test_approximate_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [3.0, 0.0]),
        (4, [0.0, 0.0]),
        (5, []),
    ]
    df = with_clashing_columns(
        create_stored_df(spark, valid_rows + INVALID_VECTORS, EMBEDDINGS.ddl),
        "id",
        "vector",
        "score",
        "lists",
    )

    def search(queries_df, candidates_df):
        index = build_index(candidates_df)
        return collect_sorted_tuples(
            approximate_top_k(
                index, queries_df, 5, tune_ratio(index, queries_df, 5).ratio
            )
        )

    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 3, 9.0),
        (2, 2, 1, 3.0),
        (3, 1, 2, 9.0),
        (3, 2, 1, 3.0),
    ]
    assert search(df, df) == expected
    assert search(df.limit(0), df) == search(df, df.limit(0)) == []


def test_exact_neighbours_matches_reference_sql_on_sample_data(spark, large_sample_dir):
    assert_matches_sql(
        exact_neighbours(spark, large_sample_dir),
        get_reference_sql(exact_neighbours),
        large_sample_dir,
    )


def test_approximate_neighbours_reports_and_meets_recall_on_sample_data(
    spark, large_sample_dir
):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_tuples(
                EMBEDDINGS.read(spark, large_sample_dir)
            )
        ]
    )
    actual = collect_sorted_tuples(approximate_neighbours(spark, large_sample_dir))
    measured_recall = recall(
        [row[:4] for row in actual],
        brute_force_knn(vectors, range(0, len(vectors), 20), 20),
    )
    assert measured_recall == pytest.approx(actual[0][4]) and measured_recall >= 0.9
