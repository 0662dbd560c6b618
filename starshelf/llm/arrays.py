"""Vectorized NumPy and Arrow helpers shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def flat_values(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a string or binary array and its value offsets."""
    offsets = lengths_to_offsets(pc.binary_length(values))
    if not offsets[-1]:
        return np.empty(0, dtype), offsets
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets_buffer, data_buffer = values.buffers()
    start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    offsets //= np.dtype(dtype).itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1], start), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets. The inverse of ``flat_values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every value that occurs more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across machines."""
    distinct = strings.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[strings.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    window_hashes = hashes
    for offset in range(1, width):
        window_hashes = mix64(window_hashes[:-1]) + hashes[offset:]
    return window_hashes


def rank_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Rank each sliding window of ``width`` codes lexicographically, using prefix doubling."""
    ranks, covered = codes.astype(np.int64), 1
    while covered < width:
        step = min(covered, width - covered)
        pairs = ranks[:-step] * (ranks.max(initial=0) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        covered = covered + step
    return ranks
