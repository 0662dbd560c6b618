"""Hash-and-displace minimal perfect hashing (Belazzougui, Botelho and Dietzfelbinger, 2009).

``n`` distinct keys are hashed into ``n`` buckets. A multi-key bucket stores a seed that maps its
keys to free slots; a single-key bucket stores its slot, encoded as a negative number. Looking up a
key's slot in ``0..n-1`` therefore takes one read.
"""

from itertools import count

import numpy as np

from starshelf.llm.arrays import duplicate_mask, mix64

SEED_TYPE = np.dtype("<i4")


def get_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each 64-bit key's bucket index in a table of ``size`` seeds."""
    return _hash_to_slots(keys, np.zeros(1, SEED_TYPE), size)


def get_slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its bucket's seed. Unknown keys map to an arbitrary slot."""
    return np.where(seeds < 0, ~seeds, _hash_to_slots(keys, seeds, size))


def build_seeds(keys: np.ndarray) -> np.ndarray:
    """Build seeds that map distinct keys one-to-one onto slots, independent of key order."""
    if duplicate_mask(keys).any():
        raise ValueError("A perfect hash needs distinct keys.")
    size = len(keys)
    seeds = np.zeros(size, SEED_TYPE)
    is_free = np.ones(size, bool)
    buckets = get_buckets(keys, size)
    bucket_sizes = np.bincount(buckets)[buckets]
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        candidate_seeds = count(1)
        while len(pending):
            seeds[buckets[pending]] = next(candidate_seeds)
            slots = _hash_to_slots(keys[pending], seeds[buckets[pending]], size)
            collisions = ~is_free[slots] | duplicate_mask(slots)
            needs_retry = np.isin(buckets[pending], buckets[pending[collisions]])
            is_free[slots[~needs_retry]] = False
            pending = pending[needs_retry]
    seeds[np.sort(buckets[bucket_sizes == 1])] = ~np.flatnonzero(is_free)
    return seeds


def _hash_to_slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    hashes = mix64(keys.view(np.uint64) + mix64(seeds.astype(np.uint64)))
    return (hashes % np.uint64(size)).astype(np.int64)
