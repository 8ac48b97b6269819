"""Exact top-k inner product search, using cover trees over both queries and candidates.

The top level of the candidate tree is the Spark partitioning: cells around sampled centres, each with a covering
radius. A query first searches its best-scoring cell, and is then routed only to cells whose score upper bound is at
least its current k-th score. Each task runs a dual-tree search over a block's queries and candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, or_default
from starwright.llm.cover_tree import dual_tree_search
from starwright.llm.tasks import to_list_array, apply_arrow_udf, lengths_to_offsets
from starwright.llm.vectors import (
    SCORE_BATCH_SIZE,
    Vectors,
    as_matrix,
    norms,
    rank_top_k,
    rounding_error_bound,
    search_cells,
)
from starwright.storage.scratch import materialize


@dataclass(frozen=True)
class _Cells:
    """The IDs (`numbers`), centres and covering radii of the non-empty cells."""

    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    def home(self, vectors: pa.Array) -> pa.Array:
        """Return the ID of the cell with the highest-scoring centre for each query."""
        return pa.array(
            self.numbers[(self._matrix(vectors) @ self.centres.T).argmax(axis=1)]
        )

    def within_reach(self, packed_queries: pa.Array) -> pa.Array:
        """Return the cells that could meet each query's score threshold. Each input list is `[threshold, *vector]`."""
        thresholds, queries = np.hsplit(
            as_matrix(packed_queries, self.centres.shape[1] + 1), [1]
        )
        tolerance = rounding_error_bound(
            queries, (norms(self.centres) + self.radii).max()
        )
        probe_mask = (
            queries @ self.centres.T + np.outer(norms(queries), self.radii)
            >= thresholds - tolerance[:, None]
        )
        return to_list_array(
            self.numbers[np.nonzero(probe_mask)[1]],
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, self.centres.shape[1])


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: ColumnOrName = "embedding",
    cell_rows: int = 8192,
    max_cells: int = 4096,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank` (1-based), `key` and `score`.

    Both inputs need an integer `key` and a `vector`; scores are exact integers if both vectors are integer-typed.
    Candidates with the same key as the query are excluded, and ties are broken by the smallest key. If there are fewer
    than `k` candidates, all are returned. One cell is created per `cell_rows` candidates, up to `max_cells`; only
    cell centres are collected to the driver.

    Rows with a null key, a null vector, or a null or non-finite vector component are dropped. Duplicate keys keep
    their minimum vector. Shorter vectors are zero-padded. Other columns are ignored, and empty input produces an
    empty result. An integer score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    query_vectors = Vectors.of(queries, key, vector)
    corpus = Vectors.of(candidates, key, vector)
    members, cells = _partition_into_cells(
        corpus, min(math.ceil(corpus.count / cell_rows), max_cells)
    )
    broadcast_cells = spark.sparkContext.broadcast(cells)
    batch_size = SCORE_BATCH_SIZE // max(len(cells.numbers), 1)

    def probe_cells(
        routed_queries: DataFrame, cell: Column, *extra_columns: str
    ) -> DataFrame:
        probes = routed_queries.select(
            cell.alias("cell"), "id", "vector", *extra_columns
        )
        return search_cells(
            members,
            probes,
            lambda collector, *_: dual_tree_search(collector),
            corpus.width,
            k,
        )

    initial_cell = apply_arrow_udf(
        spark,
        lambda vectors: broadcast_cells.value.home(vectors),
        F.col("vector"),
        "int",
        batch_size,
    )
    assigned_queries = materialize(
        query_vectors.rows.filter(F.lit(corpus.count > 0)).withColumn(
            "home", initial_cell
        )
    )
    initial_hits = materialize(
        rank_top_k(probe_cells(assigned_queries, F.col("home")), k)
    )

    kth_scores = initial_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").cast("double")
    )
    with_thresholds = assigned_queries.join(kth_scores, "id", "left").withColumn(
        "floor", or_default("score", -math.inf)
    )
    packed_query = F.array_prepend(
        F.col("vector").cast("array<double>"), F.col("floor")
    )
    candidate_cells = apply_arrow_udf(
        spark,
        lambda batch: broadcast_cells.value.within_reach(batch),
        packed_query,
        "array<int>",
        batch_size,
    )
    remaining_probes = materialize(
        with_thresholds.withColumn(
            "cells", F.array_remove(candidate_cells, F.col("home"))
        )
    )
    hits = initial_hits.drop("rank").unionByName(
        probe_cells(remaining_probes, F.explode("cells"), "floor")
    )
    return rank_top_k(hits, k).withColumnRenamed("id", key)


def _partition_into_cells(corpus: Vectors, num_cells: int) -> tuple[DataFrame, _Cells]:
    """Assign each vector to the `cell` of its nearest sampled centre, returning the rows and the cell metadata."""
    spark = corpus.rows.sparkSession
    sample = as_matrix(corpus.sample(num_cells + 100)["vector"], corpus.width)
    centres = np.random.default_rng(0).permutation(sample)[:num_cells].astype(float)
    broadcast_centres = spark.sparkContext.broadcast(centres)
    assignment = apply_arrow_udf(
        spark,
        lambda vectors: _assign_nearest_centre(vectors, broadcast_centres.value),
        F.col("vector"),
        "struct<cell: int, distance: double>",
        SCORE_BATCH_SIZE // max(num_cells, 1),
    )
    members = materialize(
        corpus.rows.withColumn("place", assignment).select("id", "vector", "place.*")
    )
    cell_radii = (
        members.groupBy("cell")
        .agg(F.max("distance").alias("radius"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids = cell_radii["cell"].to_numpy()
    return members.drop("distance"), _Cells(
        cell_ids, centres[cell_ids], cell_radii["radius"].to_numpy()
    )


def _assign_nearest_centre(vectors: pa.Array, centres: np.ndarray) -> pa.Array:
    points = as_matrix(vectors, centres.shape[1])
    cells = (norms(centres) ** 2 - 2.0 * points @ centres.T).argmin(axis=1)
    return pa.StructArray.from_arrays(
        [cells.astype(np.int32), norms(points - centres[cells])], ["cell", "distance"]
    )
