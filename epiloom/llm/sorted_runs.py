"""Merge sorted runs of substrings using binary search, vectorized across groups."""

from __future__ import annotations

import numpy as np

from epiloom.llm import arrays


class Substrings:
    """Substrings of ``length`` bytes (at least 8) that start at the given ``positions`` in ``text``."""

    def __init__(self, text: np.ndarray, positions: np.ndarray, length: int):
        n_windows = len(text) - length + 1
        self.whole = np.ndarray(n_windows, f"S{length}", text, strides=(1,))[positions]
        # Store the 8-byte prefix as an integer, which is enough to resolve most comparisons.
        self.heads = np.ndarray(n_windows, ">u8", text, strides=(1,))[positions].astype(
            np.uint64
        )

    def search(
        self,
        sorted_indices: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return each query's leftmost insertion point in ``sorted_indices[low:high]``, or ``high`` if past the end."""
        sorted_prefixes = self.heads.take(sorted_indices)
        query_prefixes = self.heads.take(queries)
        for power in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(low + (1 << power), high) - 1
            probe_prefixes = sorted_prefixes.take(probes)
            is_less = probe_prefixes < query_prefixes
            ties = np.flatnonzero(probe_prefixes == query_prefixes)
            is_less[ties] = self.whole.take(
                sorted_indices.take(probes.take(ties))
            ) < self.whole.take(queries.take(ties))
            low = np.where(is_less, probes + 1, low)
        return low

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = self.heads.take(left) == self.heads.take(right)
        ties = np.flatnonzero(is_equal)
        is_equal[ties] = self.whole.take(left.take(ties)) == self.whole.take(
            right.take(ties)
        )
        return is_equal


def find_first_occurrences(
    substrings: Substrings, run_sizes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """For each substring, return the index of an equal one in the earliest run of its group that contains it.

    ``substrings`` must consist of non-empty sorted runs of ``run_sizes``, and runs with the same ``groups``
    value must be adjacent. Each round merges a group's runs pairwise: substrings from the right run are looked
    up in the left run and inserted if missing, so no re-sorting is needed.
    """
    first_indices = np.arange(run_sizes.sum())
    sorted_indices = first_indices.copy()
    matches_by_round = []
    while True:
        n_runs = np.diff(arrays.find_run_offsets(groups))
        needs_merge = np.repeat(n_runs > 1, n_runs)
        if not needs_merge.any():
            break
        is_right = arrays.concat_ranges(np.zeros_like(n_runs), n_runs) % 2 == 1
        is_left = needs_merge & ~is_right
        queries = sorted_indices[np.repeat(is_right, run_sizes)]
        sorted_indices = sorted_indices[np.repeat(is_left, run_sizes)]
        target_runs = np.repeat(np.cumsum(is_left)[is_right] - 1, run_sizes[is_right])
        run_sizes = run_sizes[is_left]
        groups = groups[is_left]
        run_offsets = arrays.lengths_to_offsets(run_sizes)
        ends = run_offsets.take(target_runs + 1)
        positions = substrings.search(
            sorted_indices, run_offsets.take(target_runs), ends, queries
        )
        candidates = sorted_indices.take(np.minimum(positions, ends - 1))
        is_found = substrings.are_equal(candidates, queries)
        matches_by_round.append((queries[is_found], candidates[is_found]))
        sorted_indices = _insert_at(
            sorted_indices, positions[~is_found], queries[~is_found]
        )
        run_sizes = run_sizes + np.bincount(
            target_runs[~is_found], minlength=len(run_sizes)
        )
    for duplicates, originals in reversed(matches_by_round):
        first_indices[duplicates] = first_indices[originals]
    return first_indices


def _insert_at(
    array: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a copy of ``array`` with ``values`` inserted before ``positions``, which must be in ascending order."""
    merged = np.empty(len(array) + len(values), array.dtype)
    is_existing = np.ones(len(array) + len(values), bool)
    positions = positions + np.arange(len(positions))
    merged[positions], is_existing[positions] = values, False
    merged[is_existing] = array
    return merged
