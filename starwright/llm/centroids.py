"""Balanced clustering on the unit sphere, with a graph index for approximate nearest-centroid search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starwright.llm.vectors import SCORE_BATCH_SIZE, norms, positions_within_runs

SPLIT_ROUNDS = 8
# Each centroid links to its nearest neighbours, a few random shortcuts, and the next centroid to ensure connectivity.
NEAR_LINKS, FAR_LINKS = 20, 3
# Number of search entry points, and the minimum number of candidates kept per point.
BEAM_WIDTH = 16


class NearestCentroids(NamedTuple):
    """Point-centroid pairs and their distances, sorted by point and then by ascending distance."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def only(self, selector: np.ndarray) -> NearestCentroids:
        """Select pairs by boolean mask or index array."""
        return NearestCentroids(*(values[selector] for values in self))

    def within(self, ratio: float) -> np.ndarray:
        """Return a mask of pairs whose distance is at most `ratio` times the point's nearest-centroid distance."""
        return (
            self.distance / ratio
            <= self.distance[np.searchsorted(self.point, self.point)]
        )


class CentroidGraph:
    """A proximity graph for finding nearby centroids without an exhaustive scan."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        num_centroids = len(centroids)
        batches = np.array_split(
            centroids, num_centroids * num_centroids // SCORE_BATCH_SIZE + 1
        )
        k = min(NEAR_LINKS + 1, num_centroids)
        near_links = np.vstack(
            [
                np.argpartition(batch @ centroids.T, -k, axis=1)[:, -k:].copy()
                for batch in batches
            ]
        )
        far_links = np.random.default_rng(0).integers(
            num_centroids, size=(num_centroids, FAR_LINKS)
        )
        self._links = np.column_stack(
            [near_links, far_links, np.roll(np.arange(num_centroids), -1)]
        )
        self._entries = np.unique(
            np.linspace(0, num_centroids - 1, BEAM_WIDTH).astype(int)
        )

    def search(self, points: np.ndarray, ratio: float = 1.0) -> NearestCentroids:
        """Return the `BEAM_WIDTH` nearest centroids found for each point, plus any others found within `ratio`.

        Beam search expands the neighbours of each qualifying centroid until no new centroid qualifies.
        """
        num_centroids = len(self.centroids)
        visited = np.zeros(len(points) * num_centroids, bool)
        frontier = (
            np.arange(len(points))[:, None] * num_centroids + self._entries
        ).ravel()
        beam = NearestCentroids(np.empty(0, int), np.empty(0, int), np.empty(0))
        while len(frontier):
            visited[frontier], previous_size = True, len(beam.point)
            scored = self._measure(points, *np.divmod(frontier, num_centroids))
            candidates = NearestCentroids(
                *map(np.concatenate, zip(beam, scored, strict=True))
            )
            # Distances on the unit sphere are below 4, so a single sort key orders by point and then by distance.
            candidates = candidates.only(
                order := np.argsort(4 * candidates.point + candidates.distance)
            )
            in_beam = (
                positions_within_runs(candidates.point) < BEAM_WIDTH
            ) | candidates.within(ratio)
            beam = candidates.only(in_beam)
            added = candidates.only(in_beam & (order >= previous_size))
            neighbours = (
                added.point[:, None] * num_centroids + self._links[added.centroid]
            ).ravel()
            neighbours = np.sort(neighbours[~visited[neighbours]])
            frontier = neighbours[np.diff(neighbours, prepend=-1) > 0]
        return beam

    def _measure(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> NearestCentroids:
        batches = np.array_split(
            np.arange(len(point_ids)), len(point_ids) * points.shape[1] // 2**16 + 1
        )
        distances = [
            norms(points[point_ids[batch]] - self.centroids[centroid_ids[batch]])
            for batch in batches
        ]
        return NearestCentroids(point_ids, centroid_ids, np.concatenate(distances))


def fit_balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids for `num_clusters` equal-sized clusters. Nearby centroids tend to have adjacent indices.

    Uses bisecting k-means, shifting each split boundary to balance the cluster sizes.
    """
    if num_clusters == 1:
        return l2_normalize(points.sum(axis=0, keepdims=True))
    left_clusters = num_clusters // 2
    split_index = len(points) * (num_clusters // 2) // num_clusters
    farthest_point = points[norms(points - points.mean(axis=0)).argmax()]
    axis = farthest_point - points[norms(points - farthest_point).argmax()]
    for _ in range(SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argsort(points @ axis, kind="stable")], [split_index]
        )
        axis = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, left_clusters),
            fit_balanced_centroids(right, num_clusters - left_clusters),
        ]
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero vectors unchanged."""
    lengths = norms(vectors)[:, None]
    return vectors / np.where(lengths > 0, lengths, 1)
