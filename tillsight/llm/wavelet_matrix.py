"""Wavelet matrix (Claude et al. 2015): an integer sequence stored as one bit plane per binary digit.

The first plane holds each value's most significant bit. Between planes, the values are stably partitioned, zeros first.
Equal values end up contiguous, so rank and select queries can map between positions and values without unpacking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")
COUNT_DTYPE = np.dtype("<u4")

_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class BitPlane:
    """A little-endian bit vector padded to whole blocks, with a rank directory counting the ones before each block."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        words = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_WORDS, WORD_DTYPE)
        words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(words, (popcounts.cumsum() - popcounts).astype(COUNT_DTYPE))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        widths = (
            (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(WORD_DTYPE)
        )
        masks = np.where(
            widths == 64,
            ~WORD_DTYPE.type(0),
            (WORD_DTYPE.type(1) << widths % 64) - WORD_DTYPE.type(1),
        )
        local_ranks = np.bitwise_count(
            self.words.reshape(-1, _BLOCK_WORDS)[blocks] & masks
        ).sum(axis=1, dtype=np.int64)
        return self.ones_before[blocks] + local_ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words.reshape(-1, _BLOCK_WORDS)[blocks]
        words = words if bit else ~words
        remaining = (ranks - block_ranks[blocks])[:, None]
        popcounts = np.bitwise_count(words)
        skipped = popcounts.cumsum(axis=1, dtype=np.int64) <= remaining
        word_index = skipped.sum(axis=1)
        remaining = remaining - (popcounts * skipped).sum(
            axis=1, keepdims=True, dtype=np.int64
        )
        bits = np.unpackbits(
            words[np.arange(len(words)), word_index].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            blocks * _BLOCK_BITS
            + word_index * 64
            + (bits.cumsum(axis=1, dtype=np.int16) <= remaining).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` values stored as bit planes, from most to least significant."""

    length: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from fewer than 2**32 non-negative values, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for bit_index in reversed(range(max_value.bit_length())):
            is_set = values & (1 << bit_index) != 0
            planes.append(BitPlane.of(is_set))
            if bit_index:
                values = np.concatenate(
                    [values.compress(~is_set), values.compress(is_set)]
                )
        return cls(len(values), planes)

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _run_of(self, value: int, end: int) -> range:
        """Return the range that occurrences of `value` before `end` occupy after partitioning by the last plane."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, end])
        for plane, bit_index in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = self._descend(plane, bounds, value >> bit_index & 1)
        return range(*bounds)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = self._descend(plane, positions, bits)
        return values

    def count(self, value: int, end: int | None = None) -> int:
        """Count occurrences of `value` before position `end`, or in the whole sequence by default."""
        return len(self._run_of(value, self.length if end is None else end))

    def positions(self, value: int) -> np.ndarray:
        """Return all positions of `value` in ascending order."""
        leaf_range = self._run_of(value, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for start in range(0, len(positions), _SELECT_BATCH_SIZE):
            batch = positions[start : start + _SELECT_BATCH_SIZE]
            for bit_index, plane in enumerate(reversed(self.planes)):
                bit = value >> bit_index & 1
                batch[:] = plane.select(bit, batch - bit * self._zeros(plane))
        return positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, starting from the least significant plane."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit_index, plane in enumerate(reversed(self.planes)):
            is_set = np.unpackbits(
                plane.words.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            partitioned = values
            values = np.empty_like(values)
            n_zeros = self._zeros(plane)
            values[np.flatnonzero(~is_set)] = partitioned[:n_zeros]
            values[np.flatnonzero(is_set)] = partitioned[n_zeros:] | 1 << bit_index
        return values
