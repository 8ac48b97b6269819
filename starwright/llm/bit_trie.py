"""Hamming distance search over 64-bit values, using a self-join on a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of node pairs processed per batch, which bounds memory use during traversal.
PAIR_BATCH_SIZE = 2**16


class BitTries:
    """One path-compressed binary trie per ascending run of values. `offsets` holds the run starts and the final end."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        first, last = offsets[:-1], offsets[1:] - 1
        levels, node_count = [], len(first)
        while len(first):
            suffix_mask = _smear_bits_right(values[first] ^ values[last])
            is_branch = suffix_mask != 0
            levels.append(
                (
                    first,
                    ~suffix_mask,
                    np.where(is_branch, node_count + 2 * np.cumsum(is_branch) - 2, -1),
                )
            )
            first, last = first[is_branch], last[is_branch]
            split = _batch_binary_search(
                values, first, last, values[first] | suffix_mask[is_branch] >> 1
            )
            first = np.column_stack([first, split + 1]).ravel()
            last = np.column_stack([split, last]).ravel()
            node_count += len(first)
        # Per node: the index of its first value, its prefix mask, and the index of its left child (-1 for a leaf).
        self._first, self._prefix, self._child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._bits = values[self._first]
        self._size = len(values)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all values in the same run within Hamming distance `max_distance`.

        Any two values diverge at exactly one node, so traversal starts from each pair of siblings. A node pair is
        pruned as soon as the distance between their prefixes exceeds `max_distance`.
        """
        left_children = self._child[self._child >= 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIR_BATCH_SIZE:
                stack.append((left[PAIR_BATCH_SIZE:], right[PAIR_BATCH_SIZE:]))
                left = left[:PAIR_BATCH_SIZE]
                right = right[:PAIR_BATCH_SIZE]
            diff_bits = (
                (self._bits[left] ^ self._bits[right])
                & self._prefix[left]
                & self._prefix[right]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]
            left_is_deeper = self._prefix[left] > self._prefix[right]
            shallower = np.where(left_is_deeper, right, left)
            deeper = np.where(left_is_deeper, left, right)
            children = self._child[shallower]
            is_leaf = children < 0
            yield self._first[shallower[is_leaf]], self._first[deeper[is_leaf]]
            if len(children := children[~is_leaf]):
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.tile(deeper[~is_leaf], 2),
                    )
                )

    def clusters(self, max_distance: int) -> np.ndarray:
        """Label each value with the smallest index in its connected component, using union-find over close pairs."""
        parents = np.arange(self._size)
        for left, right in self.close_pairs(max_distance):
            while len(left):
                left = _roots(parents, left)
                right = _roots(parents, right)
                left, right = left[left != right], right[left != right]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        return _roots(parents, np.arange(self._size))


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values


def _batch_binary_search(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the last index whose value is at most each limit. Requires `values[low] <= limits < values[high]`."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        within_limit = values[middle] <= limits
        low = np.where(within_limit, middle, low)
        high = np.where(within_limit, high, middle)
    return low


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
