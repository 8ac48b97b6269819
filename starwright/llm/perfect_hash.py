"""A minimal perfect hash of byte strings (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace and Compress")."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

KEYS_PER_BUCKET = 2
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into small buckets. Each bucket stores a seed that maps its keys to free slots, while
    single-key buckets store the slot directly.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs keys, and all of them different")
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            key_indices = key_indices[
                np.argsort(buckets[key_indices], kind="stable")
            ].reshape(-1, size)
            self._place(buckets[key_indices[:, 0]], hashes[key_indices], occupied)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. To detect unknown keys, callers must compare against the key stored in that slot."""
        hashes = _hash_keys(keys)
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(seeds < 0, ~seeds, self._scatter(hashes, seeds))

    def _place(
        self, buckets: np.ndarray, hashes: np.ndarray, occupied: np.ndarray
    ) -> None:
        """Find collision-free seeds for equal-sized buckets. If two compete for a slot, the first takes priority."""
        for seed in count():
            if not len(buckets):
                return
            slots = self._scatter(hashes, np.array([seed]))
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[collision_free]], self._seeds[buckets[collision_free]] = (
                True,
                seed,
            )
            buckets = buckets[~collision_free]
            hashes = hashes[~collision_free]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _scatter(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ seeds.astype(np.uint64) * HASH_MULTIPLIER) * HASH_MULTIPLIER
        return ((mixed >> 32) % self._size).astype(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
