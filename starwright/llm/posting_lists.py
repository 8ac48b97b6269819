"""Approximate top-k search by inner product over balanced posting lists (Chen et al., "SPANN", 2021).

Only the centroid graph is held in memory. Each vector is assigned to its nearest centroid's posting list and, if it
lies near a cluster boundary, replicated to a few more. A query probes the lists whose centroids are within a distance
ratio of the nearest one, so easy queries probe few lists and hard queries probe many. Vectors are augmented with one
extra dimension to give them unit norm, which reduces maximum inner product search to nearest neighbour search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName
from starwright.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalize
from starwright.llm.tasks import to_list_array, apply_arrow_udf, lengths_to_offsets
from starwright.llm.vectors import (
    TopKCollector,
    Vectors,
    as_matrix,
    norms,
    positions_within_runs,
    rank_top_k,
    search_cells,
)
from starwright.storage.scratch import materialize

# Number of points per batch when searching the centroid graph.
POINT_BATCH_SIZE = 256
# Target number of postings per cell, a group of neighbouring lists. A vector or query is shuffled to a cell only once.
CELL_POSTINGS = 2**15


@dataclass(frozen=True)
class CoarseQuantizer:
    """The centroid graph and, in `residents`, the number of vectors per posting list, excluding replicas."""

    graph: CentroidGraph
    residents: np.ndarray

    def lists_for(self, vectors: pa.Array, ratio: float, k: int) -> pa.Array:
        """Return the lists to probe per query: those within `ratio`, plus the next nearest until they exceed `k` vectors."""
        centroids = self.graph.centroids
        points = l2_normalize(
            np.pad(as_matrix(vectors, centroids.shape[1] - 1), ((0, 0), (0, 1)))
        )
        nearby = self.graph.search(points, ratio)
        selected = nearby.only(nearby.within(ratio))
        probe_lists = np.split(
            selected.centroid, np.flatnonzero(np.diff(selected.point)) + 1
        )[: len(points)]
        for query_idx in np.flatnonzero(
            np.bincount(selected.point, self.residents[selected.centroid]) <= k
        ):
            nearest = np.argsort(norms(centroids - points[query_idx]))
            num_probes = np.searchsorted(np.cumsum(self.residents[nearest]), k + 1) + 1
            probe_lists[query_idx] = np.union1d(
                probe_lists[query_idx], nearest[:num_probes]
            )
        return pa.array(probe_lists, pa.list_(pa.int64()))


@dataclass(frozen=True)
class PostingIndex:
    """An index of all valid vectors, each with its posting list IDs in `lists`, nearest first."""

    postings: Vectors
    router: CoarseQuantizer
    lists_per_cell: int
    key: str
    vector: ColumnOrName


class TuningResult(NamedTuple):
    """A distance ratio and its measured recall."""

    ratio: float
    recall: float


def build_index(
    candidates: DataFrame,
    key: str = "vec_id",
    vector: ColumnOrName = "embedding",
    list_rows: int = 100,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
    max_lists: int = 16_384,
    max_sample: int = 200_000,
) -> PostingIndex:
    """Build an index with one posting list per `list_rows` vectors, up to `max_lists`.

    Centroids are fitted on a sample of 32 vectors per list, capped at about `max_sample`. Each vector is assigned to
    up to `max_replicas` lists whose centroids are at most `boundary_ratio` times as far away as the nearest.

    Rows with a null key, or whose vector is null, zero or has a null or non-finite component, are excluded from both
    the index and the queries. Duplicate keys are deduplicated, keeping the vector that sorts first. Shorter vectors
    are zero-padded. Other columns are ignored, and empty input produces an index that returns no results.
    """
    spark = candidates.sparkSession
    valid_vectors = _get_valid_vectors(candidates, key, vector)
    target_lists = min(math.ceil(valid_vectors.count / list_rows), max_lists)
    augment = partial(
        _augment_to_unit_norm, width=valid_vectors.width, norm=valid_vectors.norm
    )
    sample = np.unique(
        augment(valid_vectors.sample(min(32 * target_lists, max_sample))["vector"]),
        axis=0,
    )
    graph = CentroidGraph(
        fit_balanced_centroids(sample, max(1, min(target_lists, len(sample))))
    )
    broadcast_graph = spark.sparkContext.broadcast(graph)

    def assign_lists(vectors: pa.Array) -> pa.Array:
        return _assign_posting_lists(
            broadcast_graph.value, augment(vectors), max_replicas, boundary_ratio
        )

    list_ids = apply_arrow_udf(
        spark, assign_lists, F.col("vector"), "array<bigint>", POINT_BATCH_SIZE
    )
    postings_df = materialize(valid_vectors.rows.withColumn("lists", list_ids))
    list_sizes = (
        postings_df.groupBy(F.col("lists")[0])
        .agg(F.count("*"), F.sum(F.size("lists")))
        .toArrow()
    )
    primary_list_ids, vector_counts, posting_counts = (
        column.to_numpy() for column in list_sizes.columns
    )
    quantizer = CoarseQuantizer(
        graph, np.bincount(primary_list_ids, vector_counts, len(graph.centroids))
    )
    lists_per_cell = math.ceil(
        CELL_POSTINGS * len(graph.centroids) / max(posting_counts.sum(), 1)
    )
    return PostingIndex(
        replace(valid_vectors, rows=postings_df), quantizer, lists_per_cell, key, vector
    )


def tune_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    max_sample: int = 256,
) -> TuningResult:
    """Return the smallest tested distance ratio at which a query sample reaches `recall` against brute-force search.

    About `max_sample` queries are scored against every vector in one pass. A true neighbour is found if and only if
    one of its lists is probed, so ratios can be evaluated without running the search.
    """
    sample = _get_valid_vectors(queries, index.key, index.vector).sample(max_sample)
    width = index.postings.width
    scan = partial(_brute_force_search, queries=sample, width=width, k=k)
    hits_df = index.postings.rows.mapInArrow(
        scan, "query_id bigint, id bigint, score double, lists array<bigint>"
    )
    exact_hits = rank_top_k(hits_df, k).toArrow()
    if not len(exact_hits):
        return TuningResult(1.0, 1.0)
    hit_idx = pc.list_parent_indices(exact_hits["lists"]).to_numpy()
    list_ids = pc.list_flatten(exact_hits["lists"]).to_numpy()
    query_idx = np.searchsorted(
        sample["id"].to_numpy(), exact_hits["query_id"].to_numpy()
    )[hit_idx]

    def measure_recall(exponent: float) -> TuningResult:
        probe_lists = index.router.lists_for(sample["vector"], 1 + 2.0**exponent, k)
        is_probed = np.zeros((len(sample), len(index.router.residents)), bool)
        is_probed[pc.list_parent_indices(probe_lists), probe_lists.values] = True
        return TuningResult(
            1 + 2.0**exponent,
            len(np.unique(hit_idx[is_probed[query_idx, list_ids]])) / len(exact_hits),
        )

    # Binary search over ratios from 1 + 2**-24 to 1 + 2**8. If none reaches the target recall, probe every list.
    low, high, best = -24.0, 8.0, None
    while high - low > 0.02:
        if (trial := measure_recall(mid := (low + high) / 2)).recall >= recall:
            high, best = mid, trial
        else:
            low = mid
    return best or measure_recall(math.inf)


def approximate_top_k(
    index: PostingIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Return each query's top `k` matches in its probed lists: `query_id`, 1-based `rank`, the index key and `score`.

    Scores are double-precision inner products of the original vectors. Self-matches are excluded by key, ties are
    broken by the smallest key, and a query has fewer than `k` results only if the index has too few vectors.
    """
    if k < 1 or ratio < 1:
        raise ValueError("k and the ratio must be at least 1")
    spark = queries.sparkSession
    broadcast_quantizer = spark.sparkContext.broadcast(index.router)

    def select_probe_lists(vectors: pa.Array) -> pa.Array:
        return broadcast_quantizer.value.lists_for(vectors, ratio, k)

    def get_cell_id(list_id: Column) -> Column:
        return F.floor(list_id / index.lists_per_cell)

    def explode_by_cell(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "cell", F.explode(F.array_distinct(F.transform("lists", get_cell_id)))
        )
        return exploded_df.withColumn(
            "lists",
            F.filter("lists", lambda list_id: get_cell_id(list_id) == F.col("cell")),
        )

    probe_lists = apply_arrow_udf(
        spark, select_probe_lists, F.col("vector"), "array<bigint>", POINT_BATCH_SIZE
    )
    routed_df = materialize(
        _get_valid_vectors(queries, index.key, index.vector).rows.withColumn(
            "lists", probe_lists
        )
    )
    hits_df = search_cells(
        explode_by_cell(index.postings.rows),
        explode_by_cell(routed_df),
        _scan_lists,
        index.postings.width,
        k,
    )
    # Deduplicate hits, since a replicated vector can be found in several cells.
    return rank_top_k(hits_df.distinct(), k).withColumnRenamed("id", index.key)


def _get_valid_vectors(df: DataFrame, key: str, vector: ColumnOrName) -> Vectors:
    double_vector = F.transform(vector, lambda value: value.cast("double"))
    return Vectors.of(
        df.filter(F.exists(vector, lambda value: value != 0)), key, double_vector
    )


def _augment_to_unit_norm(vectors: pa.Array, width: int, norm: float) -> np.ndarray:
    scaled = as_matrix(vectors, width) / norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - norms(scaled) ** 2, 0))])


def _assign_posting_lists(
    graph: CentroidGraph, points: np.ndarray, max_replicas: int, boundary_ratio: float
) -> pa.Array:
    """Return each point's list IDs, skipping centroids that are closer to an already selected one than to the point."""
    nearby = graph.search(points)
    nearby = nearby.only(nearby.within(boundary_ratio))
    ranks = positions_within_runs(nearby.point)
    selected = np.tile(nearby.centroid[ranks == 0, None], max_replicas)
    replica_counts = np.ones(len(points), int)
    for rank in range(1, ranks.max(initial=0) + 1):
        point_idx, centroid_idx, point_distance = nearby.only(
            (ranks == rank) & (replica_counts[nearby.point] < max_replicas)
        )
        centroid_distance = norms(
            graph.centroids[selected[point_idx]] - graph.centroids[centroid_idx, None]
        ).min(axis=1)
        should_replicate = centroid_distance > point_distance
        point_idx = point_idx[should_replicate]
        centroid_idx = centroid_idx[should_replicate]
        selected[point_idx, replica_counts[point_idx]] = centroid_idx
        replica_counts[point_idx] += 1
    return to_list_array(
        selected[np.arange(max_replicas) < replica_counts[:, None]],
        lengths_to_offsets(replica_counts),
    )


def _scan_lists(hits: TopKCollector, queries: pa.Table, candidates: pa.Table) -> None:
    queries_by_list = _group_indices_by_list(queries)
    candidates_by_list = _group_indices_by_list(candidates)
    for list_id in queries_by_list.keys() & candidates_by_list.keys():
        hits.offer(queries_by_list[list_id], candidates_by_list[list_id])


def _group_indices_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    list_ids = pc.list_flatten(table["lists"]).to_numpy()
    unique_list_ids, counts = np.unique(list_ids, return_counts=True)
    row_indices = pc.list_parent_indices(table["lists"]).to_numpy()[
        np.argsort(list_ids, kind="stable")
    ]
    return dict(
        zip(
            unique_list_ids.tolist(),
            np.split(row_indices, np.cumsum(counts)[:-1]),
            strict=True,
        )
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = TopKCollector(queries, batch, width, k)
        hits.offer(np.arange(len(queries)), np.arange(len(batch)))
        query_idx, candidate_idx, scores = hits.settle()
        ids = batch["id"].take(candidate_idx)
        list_ids = batch["lists"].take(candidate_idx)
        yield pa.record_batch(
            {
                "query_id": queries["id"].to_numpy()[query_idx],
                "id": ids,
                "score": scores,
                "lists": list_ids,
            }
        )
