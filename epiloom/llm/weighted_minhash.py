"""Vectorized weighted shingling, MinHash LSH banding and exact weighted Jaccard similarity."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from epiloom.llm import arrays
from epiloom.llm.words import split_words, sliding_windows

# Width of a shingle hash. The remaining bits of the 64-bit sort key store the text index.
HASH_BITS = 48
# Number of bands computed from a single sampling pass over the shingles.
_BANDS_PER_DRAW = 4
_NO_SAMPLE = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    hashes: np.ndarray  # deduplicated and sorted within each text
    counts: np.ndarray
    offsets: np.ndarray  # text boundaries in hashes and counts
    in_order: np.ndarray | None = (
        None  # hashes of all occurrences, in their original order
    )
    owner: np.ndarray | None = None  # text index of each occurrence

    def of(self, text_mask: np.ndarray) -> Shingles:
        """Return the distinct shingles of the texts selected by a boolean mask."""
        sizes = np.diff(self.offsets)
        shingle_mask = np.repeat(text_mask, sizes)
        return Shingles(
            self.hashes[shingle_mask],
            self.counts[shingle_mask],
            np.append(0, np.cumsum(sizes[text_mask])),
        )

    def plain_weights(self) -> np.ndarray:
        return 1 + np.log(self.counts, dtype=np.float32)


def build_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build hashed word shingles for up to 65,536 texts.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(*arrays.unpack_binary_array(texts))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded, starts, text_indices = sliding_windows(
        word_hashes.take(words.codes), words.offsets, shingle_size
    )
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    all_hashes = arrays.splitmix64(rolling_hashes.take(starts)) >> np.uint64(
        64 - HASH_BITS
    )
    sort_keys = all_hashes | text_indices.astype(np.uint64) << np.uint64(HASH_BITS)
    sort_keys.sort()
    run_offsets = arrays.find_run_offsets(sort_keys)
    hashes = (sort_keys.take(run_offsets[:-1]) & np.uint64((1 << HASH_BITS) - 1)).view(
        np.int64
    )
    offsets = np.searchsorted(
        text_indices.take(run_offsets[:-1]), np.arange(len(texts) + 1)
    )
    return Shingles(
        hashes, np.diff(run_offsets), offsets, all_hashes.view(np.int64), text_indices
    )


class ShingleSet:
    """A sorted set of shingle hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)

    @cached_property
    def _sieve(self) -> np.ndarray:
        bloom_filter = np.zeros(8 << len(self.hashes).bit_length(), bool)
        bloom_filter[self.hashes % len(bloom_filter)] = True
        return bloom_filter

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` present in the set, and their positions in the set."""
        candidates = np.flatnonzero(self._sieve.take(hashes & (len(self._sieve) - 1)))
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


class TfIdf(NamedTuple):
    """TF-IDF weights ``(1 + ln tf) * ln(1 + n_texts / df)``, normalized by the IDF of a rare shingle.

    Only shingles found in more than ``rare_limit`` texts are stored; all others use ``df = rare_limit``.
    """

    n_texts: int
    rare_limit: float
    common: ShingleSet | None = None
    frequencies: np.ndarray | None = None

    def listing(self, hashes: pa.Array, frequencies: pa.Array) -> TfIdf:
        """Return a copy with the given common shingles and document frequencies, deduplicated by hash."""
        hashes, first_indices = np.unique(hashes.to_numpy(), return_index=True)
        return self._replace(
            common=ShingleSet(hashes), frequencies=frequencies.to_numpy()[first_indices]
        )

    def weights(self, shingles: Shingles) -> np.ndarray:
        weights = shingles.plain_weights()
        matches, positions = self.common.find(shingles.hashes)
        weights[matches] *= np.log1p(
            self.n_texts / self.frequencies[positions]
        ) / np.log1p(self.n_texts / self.rare_limit)
        return weights

    def common_share(self, shingles: Shingles, shingle_size: int) -> np.ndarray:
        """Return the fraction of each text's words that are covered by common shingles.

        A gap of at most ``shingle_size`` words between two common shingles is treated as an edit and
        counted as covered.
        """
        n_texts = len(shingles.offsets) - 1
        matches, _ = self.common.find(shingles.in_order)
        text_indices = shingles.owner[matches].astype(np.int64)
        starts = matches + text_indices * (shingle_size - 1)
        steps = np.diff(starts, append=np.iinfo(np.int64).max)
        covered = np.where(
            (steps <= 2 * shingle_size) & (np.diff(text_indices, append=-1) == 0),
            steps,
            shingle_size,
        )
        n_words = np.bincount(shingles.owner, minlength=n_texts) + shingle_size - 1
        return np.bincount(text_indices, covered, n_texts) / np.maximum(n_words, 1)


def compute_band_keys(
    shingles: Shingles, weights: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one row of LSH band keys per text.

    Two texts collide in a band with probability of about ``similarity ** band_size``.
    """
    n_draws = -(-n_bands // _BANDS_PER_DRAW)
    text_indices = arrays.offsets_to_parent_indices(shingles.offsets)
    log_weights = np.log(weights)
    samples = [
        _sample_icws(
            shingles, text_indices, log_weights, _BANDS_PER_DRAW * band_size, seed
        )
        for seed in range(n_draws)
    ]
    samples = np.hstack(samples).reshape(-1, n_draws * _BANDS_PER_DRAW, band_size)[
        :, :n_bands
    ]
    keys = np.arange(n_bands, dtype=np.uint64) << np.uint64(32)
    for row in range(band_size):
        keys = arrays.splitmix64(keys + samples[:, :, row])
    return keys.view(np.int64)


def _sample_icws(
    shingles: Shingles,
    text_indices: np.ndarray,
    log_weights: np.ndarray,
    n_bins: int,
    seed: int,
) -> np.ndarray:
    """Draw one sample per text and bin using Ioffe's improved consistent weighted sampling (ICWS).

    Hashing the shingles into bins yields ``n_bins`` samples in a single pass (Li, Li and Zhang, 2019).
    Empty bins are densified by copying from other bins, using the same probe order for all texts.
    """
    hash1 = arrays.splitmix64(
        shingles.hashes.view(np.uint64) + np.uint64((seed + 1) << HASH_BITS)
    )
    hash2 = arrays.splitmix64(hash1)
    r = -np.log(_bits_to_uniform(hash1, 0) * _bits_to_uniform(hash1, 1))
    c = -np.log(_bits_to_uniform(hash1, 2) * _bits_to_uniform(hash2, 0))
    beta = _bits_to_uniform(hash2, 1)
    t = np.floor(log_weights / r + beta)
    a = c * np.exp(-r * (t - beta + 1))
    # Positive floats sort like their bit patterns, so a bin's minimum has the argmin's sample ID in its low bits.
    sample_ids = (hash2 >> np.uint64(32)).astype(np.uint32) * np.uint32(
        0x9E3779B1
    ) + t.astype(np.int32).view(np.uint32)
    packed = a.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample_ids
    bin_minima = np.full((len(shingles.offsets) - 1) * n_bins, _NO_SAMPLE)
    np.minimum.at(
        bin_minima,
        text_indices * n_bins + (_bits_to_uniform(hash2, 2) * n_bins).astype(np.int32),
        packed,
    )

    bin_minima = bin_minima.reshape(-1, n_bins)
    sparse_rows = np.flatnonzero((bin_minima == _NO_SAMPLE).any(axis=1))
    original = densified = bin_minima[sparse_rows]
    probes = arrays.splitmix64(
        np.arange(n_bins * n_bins, dtype=np.uint64) + np.uint64(seed << 32)
    ).reshape(n_bins, n_bins)
    for source_bins in probes.argsort(axis=0):
        densified = np.where(
            densified == _NO_SAMPLE, original[:, source_bins], densified
        )
    bin_minima[sparse_rows] = densified
    return bin_minima & np.uint64(0xFFFFFFFF)


def _bits_to_uniform(bits: np.ndarray, field_idx: int) -> np.ndarray:
    """Map one of the three 21-bit fields of each random 64-bit value to a uniform float in (0, 1)."""
    field_values = (bits >> np.uint64(21 * field_idx)).astype(np.int32) & np.int32(
        (1 << 21) - 1
    )
    return (field_values.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)


def find_spanning_edges(
    hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return a spanning forest over text pairs with weighted Jaccard similarity of at least ``threshold``.

    The graph traversal compares each visited text only with unvisited ones, so a cluster of mutual
    duplicates takes a single pass. Every text must have at least one shingle.
    """
    unique_hashes, term_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    # Drop shingles that occur in only one text, since they cannot contribute to any overlap.
    is_shared = np.bincount(term_ids)[term_ids] > 1
    text_indices = arrays.offsets_to_parent_indices(offsets)[is_shared]
    term_ids = term_ids[is_shared]
    weights = weights[is_shared]
    bounds = np.searchsorted(text_indices, np.arange(len(offsets)))
    # Prune texts whose shared weight is too small to reach the threshold.
    unvisited = np.bincount(text_indices, weights, len(sizes)) >= threshold * totals * (
        1 - 1e-9
    )

    edges = []
    stack = []
    pivot_weights = np.zeros(len(unique_hashes), weights.dtype)
    candidates = (text_indices, term_ids, weights)
    while unvisited.any():
        if not stack:
            stack.append(int(unvisited.argmax()))
            unvisited[stack[0]] = False
        pivot = stack.pop()
        pivot_slice = slice(bounds[pivot], bounds[pivot + 1])
        pivot_weights[term_ids[pivot_slice]] = weights[pivot_slice]
        overlap = np.bincount(
            candidates[0],
            np.minimum(pivot_weights.take(candidates[1]), candidates[2]),
            len(sizes),
        )
        pivot_weights[term_ids[pivot_slice]] = 0
        neighbors = np.flatnonzero(
            unvisited
            & (overlap >= threshold * (totals + totals[pivot] - overlap) * (1 - 1e-9))
        )
        unvisited[neighbors] = False
        edges += [(pivot, neighbor) for neighbor in neighbors.tolist()]
        stack += neighbors.tolist()
        if 2 * np.diff(bounds)[unvisited].sum() < len(candidates[0]):
            candidates = tuple(
                column[unvisited[candidates[0]]] for column in candidates
            )
    return edges
