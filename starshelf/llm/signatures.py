"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010)."""

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starshelf.llm.arrays import (
    hash_strings,
    hash_windows,
    mix64,
    lengths_to_offsets,
    rank_windows,
    run_start_mask,
)

NUM_HASHES = 256
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
BAND_MISS_PROBABILITY = 1e-5
# Pairs estimated up to this many standard errors below the threshold are still verified.
ESTIMATE_SLACK = 5

_WORDS_PER_PLANE = NUM_HASHES // 64
_SHINGLE_BATCH_SIZE = 512
_HASH_COEFFICIENTS = mix64(
    np.arange(1, 2 * NUM_HASHES + 1, dtype=np.uint64)
) | np.uint64(1)
_PERMUTATIONS = _HASH_COEFFICIENTS[:NUM_HASHES].astype(np.uint32)
_BAND_WEIGHTS = _HASH_COEFFICIENTS[NUM_HASHES:]


@dataclass(frozen=True)
class SimilarityRule:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer
    than ``shingle_words`` words yields one shingle. Signatures store ``bits`` bits per MinHash.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 5 <= self.percent <= 100
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                f"{self} needs a word or more, 5 to 100 percent and 1 to 32 bits."
            )

    @property
    def band_size(self) -> int:
        """The largest number of hashes per LSH band that satisfies ``BAND_MISS_PROBABILITY``."""
        return max(
            size
            for size in range(1, NUM_HASHES + 1)
            if (1 - (self.percent / 100) ** size) ** (NUM_HASHES // size)
            <= BAND_MISS_PROBABILITY
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified exactly."""
        collision_prob = 2.0**-self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - ESTIMATE_SLACK * sqrt(
            match_prob * (1 - match_prob) / NUM_HASHES
        ) / (1 - collision_prob)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return self._sets(texts, hash_strings, hash_windows)

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as small, collision-free integer ids."""
        return self._sets(
            texts, lambda words: words.indices.to_numpy() + 1, rank_windows
        )

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature, packed as consecutive bit planes, and its LSH band keys."""
        minhashes = np.full((len(shingle_sets), NUM_HASHES), 2**32 - 1, np.uint32)
        for minhash, shingles in zip(minhashes, shingle_sets):
            values = (shingles >> 32).astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * _PERMUTATIONS
                np.minimum(minhash, permuted.min(axis=0), out=minhash)
        # Rehash the minima, because a product's low bits depend only on its factors' low bits.
        minhashes = mix64(minhashes + _BAND_WEIGHTS)
        bit_planes = [
            np.packbits((minhashes >> bit) & 1 > 0, axis=1) for bit in range(self.bits)
        ]
        size = self.band_size
        band_keys = (
            minhashes[:, : NUM_HASHES // size * size]
            .reshape(len(shingle_sets), -1, size)
            .sum(axis=2)
        )
        return np.hstack(bit_planes).view(np.int64), band_keys.view(np.int64)

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity along the last axis, correcting for random collisions."""
        a = a.view(np.uint64)
        b = b.view(np.uint64)
        num_mismatches = np.uint16(0)
        for word_idx in range(_WORDS_PER_PLANE):
            mismatch_bits = np.uint64(0)
            for i in range(word_idx, a.shape[-1], _WORDS_PER_PLANE):
                mismatch_bits = mismatch_bits | (a[..., i] ^ b[..., i])
            num_mismatches = num_mismatches + np.bitwise_count(mismatch_bits)
        return 1 - num_mismatches / (NUM_HASHES * (1 - 2.0**-self.bits))

    def _sets(
        self, texts: pa.Array, encode_words: Callable, encode_windows: Callable
    ) -> list[np.ndarray]:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_codes = encode_words(tokens.flatten().filter(is_word).dictionary_encode())
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths())
        ]

        word_counts = np.diff(offsets)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        shingles = encode_windows(
            np.insert(word_codes, np.repeat(offsets[1:], padding), 0),
            self.shingle_words,
        )
        shingle_counts = np.maximum(word_counts + padding - self.shingle_words + 1, 0)
        spans = zip(lengths_to_offsets(word_counts + padding), shingle_counts)
        sorted_shingles = (
            np.sort(shingles[start : start + size]) for start, size in spans
        )
        return [values[run_start_mask(values)] for values in sorted_shingles]
