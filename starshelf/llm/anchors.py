"""Select the suffixes to sort by choosing one *anchor* (minimizer) per sliding window of a text.

A window's anchor is its fixed-size substring with the lowest hash, so identical windows have the
same anchor at the same offset, regardless of their position. Adjacent windows usually share an
anchor. An anchor's *context* is the byte range covered by all windows that share it.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from starshelf.llm.arrays import mix64, run_start_mask
from starshelf.llm.suffix_sort import HASH_BASE, powers, prefix_hashes

# Number of windows hashed per tile, small enough to fit in the CPU cache.
_TILE_SIZE = 1 << 14
_POSITION_MASK = np.uint64(2**32 - 1)


class Contexts(NamedTuple):
    """Parallel arrays of each context's text index, byte range, anchor position and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def find_contexts(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> Contexts:
    """Return the contexts of the texts in ``data``, in order. Each text must span a full window."""
    num_windows = len(data) - window + 1
    tiles = [
        _find_anchor_changes(data, pos, window, anchor_size)
        for pos in range(0, num_windows, _TILE_SIZE)
    ]
    first_window, anchor, fingerprint = map(np.concatenate, zip(*tiles))
    is_new = run_start_mask(anchor)
    first_window = first_window[is_new]
    anchor = anchor[is_new]
    fingerprint = fingerprint[is_new]

    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    start = np.maximum(first_window, offsets[text_idx])
    end = np.minimum(
        np.append(first_window[1:], num_windows) + window - 1, offsets[text_idx + 1]
    )
    valid = end - start >= window
    return Contexts(
        text_idx[valid],
        start[valid],
        end[valid],
        anchor[valid],
        mix64(fingerprint[valid]),
    )


def _find_anchor_changes(
    data: np.ndarray, tile_start: int, window: int, anchor_size: int
):
    weights, inverses, positions = _tables(window)
    prefix_sums = prefix_hashes(
        data[tile_start : tile_start + _TILE_SIZE + window - 1], weights
    )
    count = len(prefix_sums) - anchor_size
    hashes = (prefix_sums[anchor_size:] - prefix_sums[:count]) * inverses[:count]

    # Pack the position into the low bits so the sliding minimum also yields the leftmost argmin.
    minima = (hashes & ~_POSITION_MASK) | positions[:count]
    covered = 1
    num_candidates = window - anchor_size + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    changes = np.flatnonzero(run_start_mask(minima))
    anchors = (minima[changes] & _POSITION_MASK).astype(np.int64)
    return changes + tile_start, anchors + tile_start, hashes[anchors]


@cache
def _tables(window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = _TILE_SIZE + window
    inverses = powers(pow(HASH_BASE, -1, 2**64), size) * np.uint64(HASH_BASE)
    return powers(HASH_BASE, size), inverses, np.arange(size, dtype=np.uint64)
