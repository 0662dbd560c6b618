"""Deficit round-robin scheduling over token queues, resumable from any output offset.

Each window is one round. Each queue in turn is credited its share of the remaining capacity, emits
the integer part as tokens and carries the remainder as its deficit. Deficits are exact integers
derived from the number of tokens scheduled so far, so a task starting mid-stream resumes exactly
where the previous task ends.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import lcm
from typing import NamedTuple


class Mixture:
    """A schedule that interleaves queues of ``sizes`` tokens in proportion to ``weights``.

    When a queue is exhausted, a new *phase* begins in which the others keep their relative weights.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float]):
        self.total = sum(sizes)
        self._queues = len(sizes)
        self._phases: list[tuple[dict[int, int], int]] = []
        scale = lcm(*(Fraction(weight).denominator for weight in weights))
        remaining = {queue: size for queue, size in enumerate(sizes) if size}
        while remaining:
            phase_weights = {
                queue: int(Fraction(weights[queue]) * scale) for queue in remaining
            }
            length = _longest_phase(phase_weights, remaining)
            self._phases.append((phase_weights, length))
            for queue, tokens in _apportion(phase_weights, length):
                remaining[queue] -= tokens
            remaining = {queue: size for queue, size in remaining.items() if size}

    def served(self, num_tokens: int) -> list[int]:
        """Return each queue's token count within the first ``num_tokens`` output tokens."""
        counts = [0] * self._queues
        for phase_weights, length in self._phases:
            for queue, tokens in _apportion(phase_weights, min(num_tokens, length)):
                counts[queue] += tokens
            num_tokens -= min(num_tokens, length)
        return counts

    def turns(self, start: int, stop: int, window: int) -> Iterator[tuple[int, int]]:
        """Yield the queue and token count of each turn in the output range ``[start, stop)``."""
        phase_start = 0
        for phase_weights, length in self._phases:
            phase_stop = phase_start + length
            offset = max(start, phase_start)
            end = min(stop, phase_stop)
            deficits = dict.fromkeys(phase_weights, 0)
            # Fast-forward: one round spanning all earlier rounds produces the same deficits.
            _schedule_round(phase_weights, deficits, offset - phase_start)
            while offset < end:
                capacity = min(window - offset % window, end - offset)
                yield from _schedule_round(phase_weights, deficits, capacity)
                offset += capacity
            phase_start = phase_stop


class SourceShare(NamedTuple):
    """One source's share of a queue split among any number of sources in proportion to size.

    Sources form a binary tree ordered by ``rank``. Each node splits its tokens between its two
    children with its own deficit round-robin, so a source only needs the subtree ``sizes`` on the
    path from its leaf to the root. It deviates from its target by less than one token per level.
    Pass arrays of Python integers to vectorize over many sources.
    """

    rank: int
    sizes: Sequence[int]

    def served(self, num_tokens):
        """Return this source's token count within the queue's first ``num_tokens`` tokens."""
        for level in reversed(range(len(self.sizes) - 1)):
            size, parent_size = self.sizes[level : level + 2]
            num_tokens = (
                num_tokens * size + (self.rank >> level & 1) * (parent_size - 1)
            ) // parent_size
        return num_tokens

    def place(self, position):
        """Map a token's ``position`` in this source to its position in the queue."""
        for level in range(len(self.sizes) - 1):
            size, parent_size = self.sizes[level : level + 2]
            position = (
                position * parent_size + (~self.rank >> level & 1) * (parent_size - 1)
            ) // size
        return position


def _longest_phase(weights: dict[int, int], remaining: dict[int, int]) -> int:
    def exceeds_remaining(length: int) -> bool:
        return any(
            tokens > remaining[queue] for queue, tokens in _apportion(weights, length)
        )

    return (
        bisect_left(range(sum(remaining.values()) + 1), True, key=exceeds_remaining) - 1
    )


def _apportion(weights: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    return _schedule_round(weights, dict.fromkeys(weights, 0), capacity)


def _schedule_round(
    weights: dict[int, int], deficits: dict[int, int], capacity: int
) -> list[tuple[int, int]]:
    turns = []
    remaining_weight = sum(weights.values())
    for queue, weight in weights.items():
        tokens, deficits[queue] = divmod(
            deficits[queue] + capacity * weight, remaining_weight
        )
        capacity = capacity - tokens
        remaining_weight = remaining_weight - weight
        if tokens:
            turns.append((queue, tokens))
    return turns
