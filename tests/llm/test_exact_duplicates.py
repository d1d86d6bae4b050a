"""Test exact deduplication against a dict-based reference implementation. All texts are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import exact_duplicates, queries, queries_sql
from epiloom.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from epiloom.llm.radix_trie import OwnerTrie
from tests.comparing import assert_equals_sql
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("ab\0", max_size=9).map(str.encode),
            st.integers(-5, 5),
            st.booleans(),
        )
    )
)
def test_each_key_is_either_in_trie_or_spilled(insertions):
    trie = OwnerTrie()
    ids_by_key = defaultdict(list)
    spilled = set()
    for key, doc_id, should_spill in insertions:
        duplicate_ids = trie.insert(key, doc_id)
        if duplicate_ids is None:
            spilled.add(key)
        else:
            assert duplicate_ids == (
                [max(doc_id, min(ids_by_key[key]))] if ids_by_key[key] else []
            )
        ids_by_key[key].append(doc_id)
        if should_spill and len(trie) > 1:
            spilled.update(key for key, _ in trie.spill())
            assert len(trie) > 0
    in_memory = {key: (node.owner, node.copies) for key, node in trie}
    assert in_memory == {
        key: (min(ids), len(ids))
        for key, ids in ids_by_key.items()
        if key not in spilled
    }
    assert len(in_memory) == len(trie) and spilled <= set(ids_by_key)


def test_trie_depth_can_exceed_recursion_limit():
    trie = OwnerTrie()
    for length in range(1500):
        trie.insert(b"a" * length, length)
    assert [(len(key), node.owner) for key, node in trie] == [
        (n, n) for n in range(1500)
    ]


@pytest.mark.parametrize(("trie_bytes", "spills"), [(1 << 27, False), (6000, True)])
def test_groups_match_reference_with_and_without_spilling(
    spark, monkeypatch, no_broadcasts, trie_bytes, spills
):
    random = Random(1)
    save_calls = []
    original_save = exact_duplicates.save
    monkeypatch.setattr(
        exact_duplicates,
        "save",
        lambda *args, **kwargs: save_calls.append(1) or original_save(*args, **kwargs),
    )
    base_text = random_text(random, 30)
    long_text = random_text(random, 200_000)
    texts = [
        base_text[: random.randrange(200)]
        + random.choice(["", " ", "\n\t ", "\u00a0", "x", "X"])
        for _ in range(600)
    ]
    texts += ["a hot text"] * 400 + [
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text[:-1] + "?",
    ]
    rows = [*zip(random.sample(range(1000, 3000), len(texts)), texts), *EDGE_CASE_ROWS]
    result_df = find_exact_duplicates(
        documents(spark, rows, copies=7, digest="x", kept=1), trie_bytes
    )
    assert (
        normalize_rows(result_df) == normalize_rows(expected(rows))
        and (len(save_calls) > 1) == spills
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (2, "other"),
        (None, "a b"),
        (None, "alone"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows, keep_id=0, row="r"))
    expected_rows = [(2, "a\nb"), (2, "other"), (None, "alone"), (5, None)]
    assert normalize_rows(deduplicated_df) == normalize_rows(
        (*row, "web", 0, "r") for row in expected_rows
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        queries.exact_duplicates(spark, medium_dir),
        medium_dir,
        queries_sql.EXACT_DUPLICATES,
    )
