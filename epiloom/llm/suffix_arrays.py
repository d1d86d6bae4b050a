"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

from epiloom.llm import arrays

# Maximum number of text segments processed at once by the vectorized Kasai scan.
_LANES = 8192


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using Larsson-Sadakane prefix doubling.

    A suffix's rank is the start position of its group. Each iteration sorts only the groups that
    still contain multiple suffixes, keyed by the rank of the suffix ``depth`` symbols ahead.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int32)
    suffix_array, keys, depth = _sort_by_leading_symbols(symbols)
    ranks = np.zeros(n + 1, np.int32)
    positions = np.arange(n, dtype=np.int32)
    suffixes = suffix_array
    while True:
        is_group_start = arrays.changes(keys)
        group_starts = np.maximum.accumulate(positions * is_group_start)
        ranks[suffixes] = group_starts + 1
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if len(unsorted) == 0:
            return suffix_array
        positions = positions.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group_starts.take(unsorted).astype(np.int64) << n.bit_length()
        keys |= ranks.take(suffixes + min(depth, n), mode="clip")
        keys, suffixes = _sort_by_key(
            keys, 2 * n.bit_length(), suffixes, n.bit_length()
        )
        suffix_array[positions] = suffixes
        depth *= 2


def _sort_by_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by the longest prefix that fits in an int64 with the position. 0 is the end-of-text sentinel."""
    n = len(symbols)
    dense_codes = np.cumsum(np.bincount(symbols) > 0).astype(np.int32)
    symbol_bits = int(dense_codes[-1]).bit_length()
    depth = max(1, (63 - n.bit_length()) // symbol_bits)
    padded = np.concatenate([dense_codes.take(symbols), np.zeros(depth, np.int32)])
    keys = padded[:n].astype(np.int64)
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]
    keys, order = _sort_by_key(
        keys, depth * symbol_bits, np.arange(n, dtype=np.int32), n.bit_length()
    )
    return order, keys, depth


def _sort_by_key(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are bit-packed when they fit, which is several times faster than argsort."""
    if key_bits + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    keys <<= value_bits
    keys |= values
    keys.sort()
    values = (keys & ((1 << value_bits) - 1)).astype(np.int32)
    keys >>= value_bits
    return keys, values


def argsort_segments(
    ranks: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each segment's local offsets sorted by ``ranks``, as uint8. Segments hold at most 256 positions."""
    rank_bits = len(ranks).bit_length()
    positions = arrays.concat_ranges(starts, counts)
    keys = np.repeat(np.arange(len(counts)) << rank_bits, counts) | ranks.take(
        positions
    )
    offsets = positions - np.repeat(starts, counts)
    return _sort_by_key(keys, rank_bits + len(counts).bit_length(), offsets, 8)[
        1
    ].astype(np.uint8)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, plus ``padding`` offsets past the end, zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,)).copy()


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in ``suffix_array``, capped at ``max_length``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one between consecutive suffixes,
    so each comparison resumes where the previous one stopped. Bytes are compared eight at a time.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int32)
    n_steps = -(-n // _LANES)
    n_lanes = -(-n // n_steps)
    predecessors = np.full(n_lanes * n_steps, n, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    predecessors = predecessors.reshape(n_lanes, n_steps).T.copy()
    words = sliding_uint64(data, n_steps + max_length + 8)
    lengths = np.zeros((n_steps, n_lanes), np.int32)
    positions = np.arange(n_lanes) * n_steps
    lcp = np.zeros(n_lanes, np.int64)
    for step, prev_positions in enumerate(predecessors):
        n_matched = _count_matching_prefix_bytes(
            words, positions + lcp, prev_positions + lcp
        )
        lcp += n_matched
        active_lanes = np.flatnonzero((n_matched == 8) & (lcp < max_length))
        while len(active_lanes):
            active_lcp = lcp[active_lanes]
            n_matched = _count_matching_prefix_bytes(
                words,
                positions[active_lanes] + active_lcp,
                prev_positions[active_lanes] + active_lcp,
            )
            lcp[active_lanes] = active_lcp = active_lcp + n_matched
            active_lanes = active_lanes[(n_matched == 8) & (active_lcp < max_length)]
        lengths[step] = lcp = np.minimum(
            np.minimum(lcp, max_length), n - np.maximum(positions, prev_positions)
        )
        lcp = np.maximum(lcp - 1, 0)
        positions += 1
    return lengths.T.ravel().take(suffix_array)


def _count_matching_prefix_bytes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    diff_bits = words.take(left) ^ words.take(right)
    return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
