"""An FM-index over the symbols of one shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from epiloom.llm import arrays
from epiloom.llm.suffix_arrays import build_suffix_array

# Sentinel that terminates the indexed text and pads shorter phrases in a batch.
END = 0


class BitVector:
    """A packed bit vector with a precomputed rank for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Rank queries over a symbol sequence, stored as one bit vector per level (wavelet matrix layout).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol.
    Tracing a position down to its leaf therefore gives the number of smaller symbols plus its rank.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(BitVector(bits))
            symbols = np.concatenate(
                [np.compress(~bits, symbols), np.compress(bits, symbols)]
            )

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the count of equal ones before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(positions)
            is_bit_set = bits.at(positions) if symbols is None else symbols >> level & 1
            positions = np.where(is_bit_set, bits.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of symbols from 1 to ``n_symbols - 1``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 8):
        text = np.append(symbols, END).astype(np.min_scalar_type(n_symbols))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._transform = WaveletTree(text.take(suffix_array - 1), n_symbols)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every occurrence of each row of ``phrases``."""
        active_indices = np.arange(len(phrases))
        bounds = np.tile(np.array([[0], [self._size]]), len(phrases))
        for column in phrases.T[::-1]:
            symbols = column[active_indices]
            bounds = np.where(
                symbols == END, bounds, self._transform.sorted_place(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            active_indices = active_indices[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active_indices, counts), self._locate(
            arrays.concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve BWT rows to text positions by following the LF mapping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._is_sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.sorted_place(rows[~found])
            steps = steps + 1
        return positions
