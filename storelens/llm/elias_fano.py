"""Compressed integer sequences with vectorised lookups that need no decompression.

Each is stored as a few arrays of 64-bit words, so it also works on a memory-mapped file.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np

from storelens.llm.workers import lengths_to_offsets

# The select index stores a cumulative popcount per 16-bit unit and a hint for every fourth set bit.
_UNIT_BITS, _HINT_SHIFT = 16, 2


class PackedInts:
    """Bit-packed non-negative integers of a fixed width (up to 63 bits) stored in the first word."""

    def __init__(self, words: np.ndarray):
        self.words, self.width = words, int(words[0])

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the lowest ``width`` bits of each value."""
        values = (values & ((1 << width) - 1)).astype(np.uint64)
        bit_offsets = np.arange(len(values)) * width
        word_idx = 1 + (bit_offsets >> 6)
        shift = (bit_offsets & 63).astype(np.uint64)
        words = np.zeros(3 + len(values) * width // 64, np.uint64)
        words[0] = width
        np.add.at(words, word_idx, values << shift)
        np.add.at(words, word_idx + 1, values >> (64 - shift))
        return cls(words)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        values = (self.words[1:].take(word_idx) >> shift) | (
            self.words[2:].take(word_idx) << (64 - shift)
        )
        return values.view(np.int64) & ((1 << self.width) - 1)


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets
    the bit at its high part plus i, so each zero marks the end of one high part's bucket.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        self.arrays = [lows, highs]
        self._lows = PackedInts(lows)
        self._ones = _BitSelectIndex(highs)
        self._highs = highs

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sequence."""
        width = max(int(values[-1]) // len(values), 1).bit_length() - 1
        set_positions = (values >> width) + np.arange(len(values))
        bits = np.zeros(64 * ((set_positions[-1] + 1) // 64 + 1), bool)
        bits[set_positions] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        return cls(PackedInts.of(values, width).words, highs)

    def __len__(self) -> int:
        return self._ones.count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._values(positions, self._ones.find(positions))

    def pairs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``positions`` and ``positions + 1`` for about the cost of one lookup."""
        current_bits, next_bits = self._ones.find_two(positions)
        return self._values(positions, current_bits), self._values(
            positions + 1, next_bits
        )

    def _values(self, positions: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return ((bit_positions - positions) << self._lows.width) | self._lows[positions]

    @cached_property
    def _zeros(self) -> _BitSelectIndex:
        return _BitSelectIndex(~self._highs)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray | int, stops: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= target in each range, and an exact-match mask.

        The position is the range's stop if there is no such value.
        """
        highs = targets >> self._lows.width
        lows = targets & ((1 << self._lows.width) - 1)
        first, end = (
            np.minimum(np.maximum(bound, starts), stops)
            for bound in self._bucket(highs)
        )
        # Binary search on the low bits. Sort large buckets first so only they take the large steps.
        steps = np.frexp(end - first)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        left = first[order]
        right = end[order] - 1
        target_lows = lows[order]
        for step in range(int(steps.max(initial=0)), 0, -1):
            active = slice(np.count_nonzero(steps >= step))
            probes = np.minimum(left[active] + (2 ** (step - 1) - 1), right[active])
            left[active] += (probes + 1 - left[active]) * (
                self._lows[probes] < target_lows[active]
            )
        first[order] = left
        return first, (first < end) & (self._lows[first] == lows)

    def _bucket(self, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of each high part's bucket."""
        zero_ranks = np.clip(highs - 1, 0, self._zeros.count - 1)
        current_bits, next_bits = self._zeros.find_two(zero_ranks)
        bound = current_bits - zero_ranks
        is_first = highs == 0
        return bound * ~is_first, np.where(is_first, bound, next_bits - zero_ranks - 1)


class _BitSelectIndex:
    """Select index that finds the k-th set bit from cumulative per-unit popcounts."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._units = words.view(np.uint16)
        self._before = lengths_to_offsets(np.bitwise_count(self._units))
        self.count = int(self._before[-1])
        hint_offsets = -(-self._before >> _HINT_SHIFT)
        self._hints = np.repeat(
            np.arange(len(self._units), dtype=np.int32), np.diff(hint_offsets)
        )

    def find(self, ranks: np.ndarray) -> np.ndarray:
        unit_idx = self._hints.take(ranks >> _HINT_SHIFT).astype(np.int64)
        end_ranks = self._before[1:]
        unit_idx += end_ranks.take(unit_idx) <= ranks
        hint_misses = np.flatnonzero(end_ranks.take(unit_idx) <= ranks)
        unit_idx[hint_misses] = np.searchsorted(
            end_ranks, ranks[hint_misses], side="right"
        )
        table_idx = (
            self._units.take(unit_idx) * np.int64(_UNIT_BITS)
            + ranks
            - self._before.take(unit_idx)
        )
        return unit_idx * _UNIT_BITS + _build_select_table().take(table_idx)

    def find_two(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Locate the set bit of each rank and the next one (the total bit length if none follows)."""
        current_bits = self.find(ranks)
        remaining_bits = (
            self._words.take(current_bits >> 6)
            >> (current_bits & 63).view(np.uint64)
            >> np.uint64(1)
        )
        next_bits = current_bits + np.bitwise_count(
            remaining_bits ^ (remaining_bits - np.uint64(1))
        )
        last_in_word = np.flatnonzero(remaining_bits == 0)
        next_bits[last_in_word] = 64 * len(self._words)
        last_in_word = last_in_word[ranks[last_in_word] + 1 < self.count]
        next_bits[last_in_word] = self.find(ranks[last_in_word] + 1)
        return current_bits, next_bits


@cache
def _build_select_table() -> np.ndarray:
    """Build a lookup table of set-bit positions, in ascending order, for every unit value."""
    units = np.arange(2**_UNIT_BITS, dtype=np.uint16)
    unset_bits = np.unpackbits((~units).view(np.uint8), bitorder="little").reshape(
        -1, _UNIT_BITS
    )
    return np.argsort(unset_bits, axis=1, kind="stable").astype(np.uint8)
