"""Test the prefix trie against a reference implementation. All conversations are synthetic."""

from __future__ import annotations

import pytest

from epiloom.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm import chats
from tests.llm.chats import (
    group_by_conversation,
    expected_nodes,
    hex_digest,
    make_turns_df,
)
from tests.llm.corpus import normalize_rows


def test_trie_matches_hand_computed_example(spark):
    system_turns = [(conv_id, 0, "system", "Be very brief.") for conv_id in (10, 9, 2)]
    trie = build_prefix_trie(
        make_turns_df(
            spark, [*system_turns, (2, 1, "user", "Why?"), (5, 0, "user", "Why?")]
        )
    )
    assert normalize_rows(with_end_digests(trie)) == normalize_rows(
        [
            (2, 0, None, 4, 2, 2, 6, hex_digest("")),
            (2, 1, 2, 3, 1, 1, 6, hex_digest("9,10")),
            (2, 2, 2, 1, 0, 1, 0, hex_digest("2")),
            (5, 1, 2, 1, 0, 1, 0, hex_digest("5")),
        ]
    )
    assert normalize_rows(trie.ends) == normalize_rows(
        [(2, 1, 9), (2, 1, 10), (2, 2, 2), (5, 1, 5)]
    )


@pytest.mark.parametrize(
    ("shard_turns", "segment_turns"), [(1 << 14, 1024), (20, 3), (1, 1)]
)
def test_handles_edge_cases_and_deep_branches_at_any_shard_and_segment_size(
    spark, shard_turns, segment_turns
):
    texts = ["one two\tthree"] * 8 + ["", " other "]
    rows = (
        chats.random_turns(
            3, [1, 2, 3, 4, 6, 9, 12] * 8, ["user"] * 9 + ["users"], texts
        )
        + chats.EDGE_CASE_TURNS
    )
    turns_df = make_turns_df(
        spark, rows, "position", "digest", "words", "depth", "shard"
    )
    conversations_df = make_turns_df(
        spark, [(conv_id, None, None, None) for conv_id in (1, 700, 700, -9, None)]
    )
    trie = build_prefix_trie(turns_df, conversations_df, shard_turns, segment_turns)
    assert normalize_rows(with_end_digests(trie)) == normalize_rows(
        expected_nodes(group_by_conversation(rows, hex_digest) | {700: [], -9: []})
    )


def test_handles_skew_when_most_conversations_end_at_one_node(spark, no_broadcasts):
    rows = [
        (n * 997 - 500_000, 0, "user", "Hello there." if n % 5 else f"Number {n}.")
        for n in range(3000)
    ]
    trie = build_prefix_trie(make_turns_df(spark, rows), shard_turns=100)
    assert normalize_rows(with_end_digests(trie)) == normalize_rows(
        expected_nodes(group_by_conversation(rows))
    )


def test_empty_input_returns_empty_trie(spark):
    trie = build_prefix_trie(make_turns_df(spark, []))
    assert with_end_digests(trie).isEmpty() and trie.ends.isEmpty()
