"""Test suffix arrays, longest common prefix (LCP) arrays and the FM-index against brute force."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import arrays, suffix_arrays
from epiloom.llm.fm_index import END, FmIndex

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(
    bytes
)


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        min(limit, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, limit).tolist()
        == [0, *expected_lcp][: len(text)]
    )


def test_lcp_array_handles_long_repetitive_input():
    random = np.random.default_rng(0)
    block = random.integers(0, 3, 9000, dtype=np.uint8)
    data = np.concatenate([block, block[100:], np.zeros(5000, np.uint8), block[:4000]])
    text = data.tobytes()
    suffix_array = suffix_arrays.build_suffix_array(data)
    assert all(text[a:] < text[b:] for a, b in zip(suffix_array, suffix_array[1:]))
    expected_lcp = [
        len(os.path.commonprefix([text[a : a + 50], text[b : b + 50]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert suffix_arrays.build_lcp_array(data, suffix_array, 50).tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_handles_symbols_too_wide_to_pack():
    symbols = np.random.default_rng(1).integers(0, 4, 2_200_000).astype(np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(symbols)
    text = symbols.tobytes()
    assert all(
        text[a : a + 40] <= text[b : b + 40]
        for a, b in zip(suffix_array[::97], suffix_array[1::97])
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), max_size=8),
)
def test_fm_index_finds_all_occurrences(text, patterns):
    padded = np.array(
        [pattern + [END] * (4 - len(pattern)) for pattern in patterns], np.int64
    ).reshape(-1, 4)
    pattern_indices, starts = FmIndex(np.array(text, np.int64), 6, sample_every=5).find(
        padded
    )
    expected = [
        (i, pos)
        for i, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(zip(pattern_indices.tolist(), starts.tolist())) == expected


def test_groups_are_not_split_across_batches():
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    batches = pa.table({"key": keys, "text": ["x" * 100] * len(keys)}).to_batches(3)
    batch_keys = [
        batch["key"].to_pylist()
        for batch in arrays.split_batches_by_group(batches, "key", "text", 200)
    ]
    assert sum(batch_keys, []) == keys and len(batch_keys) > 1
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(batch_keys, batch_keys[1:])
    )
