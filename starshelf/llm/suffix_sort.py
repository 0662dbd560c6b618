"""Merge sort selected suffixes of a byte array, using prefix hashes for comparisons.

Two suffixes are compared by binary searching for their longest common extension (LCE), with one
polynomial hash comparison per probe. The final order is verified against the raw bytes, so a hash
collision costs time but never changes the result.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starshelf.llm.arrays import run_start_mask

HASH_BASE = 0x9E3779B97F4A7C15

# Returns the LCE length in bytes for each pair of positions, capped at a per-pair limit.
ExtensionFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_keys: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``starts`` within each run of equal ``group_keys``.

    Returns the suffix array (indices into ``starts``) and the LCP array: the length of each
    entry's longest common prefix with the previous entry, or -1 for the first entry in a group.
    """
    data = np.append(data, np.zeros(lengths.max() + 1, np.uint8))
    is_group_start = run_start_mask(group_keys)
    non_start_idx = np.flatnonzero(~is_group_start)

    def compare(lce_fn: ExtensionFn, a: np.ndarray, b: np.ndarray):
        limit = np.minimum(lengths[a], lengths[b])
        lce = lce_fn(starts[a], starts[b], limit)
        has_smaller_byte = data[starts[a] + lce] < data[starts[b] + lce]
        return np.where(lce == limit, lengths[a] < lengths[b], has_smaller_byte), lce

    exact_lce_fn = _scanned_extension(data, lengths.max())
    for lce_fn in _hashed_extension(data, base), exact_lce_fn:
        order = _merge_sort(is_group_start, lambda a, b: compare(lce_fn, a, b)[0])
        out_of_order, lce = compare(
            exact_lce_fn, order[non_start_idx], order[non_start_idx - 1]
        )
        if not out_of_order.any():
            break
    lcp_array = np.full(len(starts), -1)
    lcp_array[non_start_idx] = lce
    return order, lcp_array


def _hashed_extension(data: np.ndarray, base: int) -> ExtensionFn:
    weights = powers(base, len(data))
    hashes = prefix_hashes(data, weights)

    def make_hash_matcher(
        a: np.ndarray, b: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        # Cross-multiply by the other side's weight to align the hashes without division.
        hash_a = hashes[a]
        hash_b = hashes[b]
        weight_a = weights[a]
        weight_b = weights[b]
        return (
            lambda size: (hashes[a + size] - hash_a) * weight_b
            == (hashes[b + size] - hash_b) * weight_a
        )

    def compute_lce(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        mismatch_idx = np.flatnonzero(~make_hash_matcher(a, b)(limit))
        hashes_match = make_hash_matcher(a[mismatch_idx], b[mismatch_idx])
        max_length = limit[mismatch_idx]
        match_length = np.zeros_like(max_length)
        for bit in reversed(range(int(max_length.max(initial=0)).bit_length())):
            probe_length = np.minimum(match_length + (1 << bit), max_length)
            match_length = np.where(
                hashes_match(probe_length), probe_length, match_length
            )
        lce = limit.copy()
        lce[mismatch_idx] = match_length
        return lce

    return compute_lce


def _scanned_extension(data: np.ndarray, max_length: int) -> ExtensionFn:
    windows = sliding_window_view(data, max_length + 1)

    def compute_lce(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        stop_mask = windows[a] != windows[b]
        stop_mask[np.arange(len(a)), limit] = True
        return stop_mask.argmax(axis=1)

    return compute_lce


def _merge_sort(
    is_group_start: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge sort all groups at once, bottom-up. ``is_group_start`` marks their first items."""
    order = np.arange(len(is_group_start))
    pos_in_group = order - np.maximum.accumulate(np.where(is_group_start, order, 0))
    for level in range(int(pos_in_group.max()).bit_length()):
        width = 1 << level
        in_right_run = (pos_in_group & width) > 0
        right_idx = np.flatnonzero(in_right_run)
        left_start = right_idx - pos_in_group[right_idx] % (2 * width)
        low, high = left_start.copy(), left_start + width
        while len(active_idx := np.flatnonzero(low < high)):
            middle = (low[active_idx] + high[active_idx]) // 2
            is_less = less_than(order[right_idx[active_idx]], order[middle])
            high[active_idx[is_less]] = middle[is_less]
            low[active_idx[~is_less]] = middle[~is_less] + 1
        # Hash collisions can make comparisons inconsistent; the result must still be a permutation.
        from_right = np.zeros(len(order), bool)
        from_right[right_idx - width + np.maximum.accumulate(low) - left_start] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order = merged
    return order
