"""Cover trees and dual-tree maximum inner product search.

Based on Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starwright.llm.vectors import TopKCollector, norms

# Factor by which the covering radius shrinks at each level.
BASE = 1.3
MAX_CHILDREN = 12
# Below these leaf sizes, a single matrix multiplication is cheaper than further pruning.
CANDIDATE_LEAF, QUERY_LEAF = 512, 128


class CoverTree:
    """A cover tree node whose `members` (indices into `points`) all lie within `radius` of the member `centre`."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        members: np.ndarray | None = None,
        centre: int = 0,
    ) -> None:
        self._points = points.astype(float, copy=False)
        self._leaf_size = leaf_size
        self.members = np.arange(len(points)) if members is None else members
        self.centre = centre
        self.point = self._points[centre]
        self.norm, self.radius = float(norms(self.point)), float(
            norms(self._points[self.members] - self.point).max()
        )

    @cached_property
    def children(self) -> list[CoverTree]:
        """Child nodes, built lazily on first access.

        The first child shares this node's centre. Farthest-first traversal adds centres until every member is within
        `radius / BASE` of one. In high dimensions every member could become a child, so fan-out is capped at
        `MAX_CHILDREN`, even if the radius then shrinks less. Either way, the distance between child centres is at
        least the largest child radius.
        """
        if len(self.members) <= self._leaf_size or not self.radius:
            return []
        points = self._points[self.members]
        centres = [self.centre]
        min_distances = norms(points - self.point)
        assignments = np.zeros(len(points), int)
        while (
            len(centres) < MAX_CHILDREN
            and min_distances[farthest := min_distances.argmax()] > self.radius / BASE
        ):
            distances = norms(points - points[farthest])
            assignments[distances < min_distances], min_distances = len(
                centres
            ), np.minimum(min_distances, distances)
            centres.append(self.members[farthest])
        return [
            CoverTree(
                self._points,
                self._leaf_size,
                self.members[assignments == child_index],
                centre,
            )
            for child_index, centre in enumerate(centres)
        ]

    def best_case(self, other: CoverTree) -> float:
        """Return an upper bound on the inner product between members of this node and members of `other`."""
        return (
            self.point @ other.point
            + self.radius * other.norm
            + (self.norm + self.radius) * other.radius
        )


def dual_tree_search(collector: TopKCollector) -> None:
    """Pass each query's potential top-k candidates to `collector`, pruning others where the tree bounds allow.

    A node pair is pruned if its upper bound is below the lowest k-th score among its queries. Candidates with the
    highest bounds are visited first, which tightens those thresholds early.
    """
    query_norms = norms(collector.queries)
    stack = [
        (
            CoverTree(collector.queries, QUERY_LEAF),
            CoverTree(collector.candidates, CANDIDATE_LEAF),
        )
    ]
    while stack:
        queries, candidates = stack.pop()
        thresholds = collector.floor[queries.members]
        if queries.best_case(candidates) < thresholds.min():
            continue
        if candidates.children and (
            candidates.radius > queries.radius or not queries.children
        ):
            stack += [
                (queries, child)
                for child in sorted(candidates.children, key=queries.best_case)
            ]
        elif queries.children:
            stack += [(child, candidates) for child in queries.children]
        else:
            upper_bounds = (
                collector.queries[queries.members] @ candidates.point
                + query_norms[queries.members] * candidates.radius
            )
            collector.offer(
                queries.members[upper_bounds >= thresholds], candidates.members
            )
