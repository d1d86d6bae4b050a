"""Test the merge of sorted runs against a linear search of all earlier runs."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import arrays
from epiloom.llm.sorted_runs import Substrings, find_first_occurrences
from epiloom.llm.suffix_arrays import argsort_segments, build_suffix_array

STRING_LENGTH = 10
# Use few distinct strings, so pairs are equal or differ in the first or last bytes. Include the min and max byte values.
STRINGS = st.tuples(*[st.sampled_from([b"\0", b"a", b"\xff"])] * 3).map(
    lambda b: b[0] + b"\0" * 7 + b[1] + b[2]
)
GROUPS = st.lists(
    st.lists(
        st.lists(STRINGS, min_size=1, max_size=9).map(sorted), min_size=1, max_size=11
    ),
    min_size=1,
)


@settings(max_examples=200, deadline=None, database=None)
@given(GROUPS)
def test_finds_first_run_containing_each_string_within_group(groups):
    runs = [(group_id, run) for group_id, group in enumerate(groups) for run in group]
    strings = [(i, string) for i, (_, run) in enumerate(runs) for string in run]
    text = np.frombuffer(b"".join(string for _, string in strings), np.uint8)
    run_sizes = np.array([len(run) for _, run in runs])
    group_ids = np.array([group_id for group_id, _ in runs])
    first_indices = find_first_occurrences(
        Substrings(text, np.arange(len(strings)) * STRING_LENGTH, STRING_LENGTH),
        run_sizes,
        group_ids,
    )
    assert [strings[i] for i in first_indices] == [
        (
            next(
                i
                for i, (group_id, run) in enumerate(runs)
                if group_id == runs[run_index][0] and string in run
            ),
            string,
        )
        for run_index, string in strings
    ]


def test_argsort_segments_returns_offsets_in_suffix_order():
    data = np.random.default_rng(0).integers(3, size=900).astype(np.uint8)
    starts = np.array([5, 0, 700, 300])
    counts = np.array([20, 0, 1, 255], np.uint8)
    order = argsort_segments(np.argsort(build_suffix_array(data)), starts, counts)
    for start, count, segment_order in zip(
        starts, counts, np.split(order, arrays.lengths_to_offsets(counts)[1:-1])
    ):
        assert segment_order.tolist() == sorted(
            range(count), key=lambda offset: data[start + offset :].tobytes()
        )
