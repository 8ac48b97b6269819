"""Shared helpers for exact and approximate vector search: validation, bounded-size blocks and top-k selection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starwright.functions.columns import ColumnOrName, as_column
from starwright.llm.tasks import prepare_workers
from starwright.operators.sizing import shuffle_partitions
from starwright.storage.scratch import materialize_and_measure

# Approximate limits on the candidate vector components, candidate rows and queries that a task holds at a time.
BLOCK_VALUES = 2**22
BLOCK_ROWS = 2**16
BLOCK_QUERIES = 1024
SCORE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Vectors:
    """Materialized rows with a unique `id` and a finite `vector`, plus their count and maximum dimension and norm."""

    rows: DataFrame
    count: int
    width: int
    norm: float

    @classmethod
    def of(cls, df: DataFrame, key: ColumnOrName, vector: ColumnOrName) -> Vectors:
        """Build from `df`, dropping null keys and non-finite vectors. Duplicate keys keep their smallest vector."""
        rows = df.select(
            as_column(key).cast("bigint").alias("id"), as_column(vector).alias("vector")
        )
        element_type = (
            "bigint"
            if isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
            else "double"
        )
        valid_rows = rows.filter(F.col("id").isNotNull() & is_finite("vector"))
        deduplicated = valid_rows.groupBy("id").agg(
            F.min("vector").cast(f"array<{element_type}>").alias("vector")
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
        materialized, metrics = materialize_and_measure(
            deduplicated.withColumn("norm", F.sqrt(squared_norm)),
            count=F.count("*"),
            width=F.max(F.size("vector")),
            norm=F.max("norm"),
        )
        return cls(
            materialized.drop("norm"),
            metrics["count"],
            metrics["width"] or 1,
            metrics["norm"] or 1.0,
        )

    def sample(self, size: int) -> pa.Table:
        """Sample about `size` rows by id hash, or return all rows if there are at most `size`."""
        return (
            self.rows.filter(F.pmod(F.xxhash64("id"), max(self.count, 1)) < size)
            .toArrow()
            .sort_by("id")
        )


class TopKCollector:
    """Collects the top `k` candidates for each query by inner product.

    Candidates are prefiltered by matrix multiplication, with a tolerance for rounding error. The rest are rescored
    component by component in the vectors' own dtype, so that identical vectors tie exactly across blocks.
    """

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, width: int, k: int
    ) -> None:
        self.queries = as_matrix(queries["vector"], width)
        self.candidates = as_matrix(candidates["vector"], width)
        self._query_ids = queries["id"].to_numpy()
        self._ids = candidates["id"].to_numpy()
        self._k = k
        self._slack = rounding_error_bound(
            self.queries, norms(self.candidates).max(initial=0)
        )
        initial_floor = (
            queries["floor"].to_numpy() if "floor" in queries.column_names else -np.inf
        )
        self.floor = initial_floor - self._slack
        """Per-query lower bound on the score needed to reach the top k."""
        self._top = np.full((len(queries), k), -np.inf)
        self._seen = self._query_ids[:, None] == self._ids
        self._kept = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._held = 0

    def offer(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Score the given query indices against the given candidate indices, ignoring pairs already seen."""
        batch_size = max(1, SCORE_BATCH_SIZE // max(len(queries), 1))
        for start in range(0, len(candidates) if len(queries) else 0, batch_size):
            batch = candidates[start : start + batch_size]
            scores = self.queries[queries].astype(float) @ self.candidates[batch].T
            pairs = np.ix_(queries, batch)
            scores[seen := self._seen[pairs]], self._seen[pairs] = -np.inf, True
            top_scores = np.partition(
                np.hstack([self._top[queries], scores]), -self._k, axis=1
            )[:, -self._k :]
            self._top[queries] = top_scores
            self.floor[queries] = np.maximum(
                self.floor[queries], top_scores[:, 0] - self._slack[queries]
            )
            row, column = np.nonzero((scores >= self.floor[queries, None]) & ~seen)
            self._kept.append((queries[row], batch[column], scores[row, column]))
            self._held += len(row)
            if self._held > SCORE_BATCH_SIZE:
                self._kept, self._held = [self.settle()], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate indices and exact scores of the top k so far. The smallest id wins ties."""
        query_idx, candidate_idx, approx_scores = map(
            np.concatenate, zip(*self._kept, strict=True)
        )
        query_idx, candidate_idx, approx_scores = (
            array[approx_scores >= self.floor[query_idx]]
            for array in (query_idx, candidate_idx, approx_scores)
        )
        scores = np.zeros(len(query_idx), self.candidates.dtype)
        if scores.dtype.kind == "i" and (np.abs(approx_scores) >= 2.0**63).any():
            raise OverflowError("an inner product does not fit 64 bits")
        for dim in range(self.candidates.shape[1]):
            scores += self.queries[query_idx, dim] * self.candidates[candidate_idx, dim]
        order = np.lexsort((self._ids[candidate_idx], -scores, query_idx))
        top_k = order[positions_within_runs(query_idx[order]) < self._k]
        return query_idx[top_k], candidate_idx[top_k], scores[top_k]


def search_cells(
    members: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[TopKCollector, pa.Table, pa.Table], None],
    width: int,
    k: int,
) -> DataFrame:
    """Score each `cell`'s `probes` against its `members` and return the top hits per block as `query_id`, `id`, `score`.

    A cell with too many of either is split into a grid of blocks, so task size does not depend on cell skew.
    `search_fn` receives the collector to fill and the block's queries and candidates. The number of cells must be
    bounded.
    """

    def count_splits(df: DataFrame, split_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / split_size).alias(output_col)
        )

    def assign_blocks(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        bucketed = df.join(grid, "cell").withColumn(
            hash_axis, F.pmod(F.xxhash64("id"), F.col(hash_axis))
        )
        return bucketed.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(replicate_axis) - 1)),
        )

    def search_block(block: pa.Table) -> pa.Table:
        queries = block.filter(block["is_query"].is_valid())
        candidates = block.filter(block["is_query"].is_null())
        collector = TopKCollector(queries, candidates, width, k)
        if len(queries) and len(candidates):
            search_fn(collector, queries, candidates)
        query_idx, candidate_idx, scores = collector.settle()
        pairs = {
            "query_id": queries["id"].take(query_idx),
            "id": candidates["id"].take(candidate_idx),
        }
        return pa.table({**pairs, "score": scores})

    block_rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // width))
    grid = F.broadcast(
        count_splits(members, block_rows, "across").join(
            count_splits(probes, BLOCK_QUERIES, "down"), "cell"
        )
    )
    query_rows = assign_blocks(probes, "down", "across").withColumn(
        "is_query", F.lit(True)
    )
    blocks = assign_blocks(members, "across", "down").unionByName(query_rows, True)
    block_keys = ["cell", "across", "down"]
    score_type = blocks.schema["vector"].dataType.elementType.simpleString()
    prepare_workers(members.sparkSession)
    # Blocks are small but compute-heavy, so their partitions must not be coalesced by size.
    grouped = blocks.repartition(shuffle_partitions(blocks), *block_keys).groupBy(
        *block_keys
    )
    return grouped.applyInArrow(
        search_block, f"query_id bigint, id bigint, score {score_type}"
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query with their `rank`. Each task keeps only its local top `k` before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), *hits.drop("query_id").columns
    ).filter(F.col("rank") <= k)


def is_finite(vector: ColumnOrName) -> Column:
    """Return true if every element of the vector is finite, otherwise false or null."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`. Truncated values would only be multiplied by zero."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), max(width, sizes.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    vectors = vectors.astype(float, copy=False)
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def rounding_error_bound(queries: np.ndarray, norm: float) -> np.ndarray:
    """Bound the floating-point error in each query's inner products or score bounds, for vectors of norm up to `norm`."""
    return 32 * (queries.shape[1] + 4) * np.finfo(float).eps * norms(queries) * norm


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
