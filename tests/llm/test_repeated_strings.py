"""Test substring deduplication against a brute-force index of all fixed-length substrings."""

from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pytest

from epiloom.llm.repeated_strings import remove_repeated_strings
from epiloom.llm.routes import ShuffleRoute
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = b"\1" * length
        n_spans = sum(key for key, _ in itertools.groupby(removed_mask))
        yield doc_id, len(text), sum(removed_mask), n_spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def summary(result_df):
    return [
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))
        for r in result_df.collect()
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    passages = [random_text(rng, n) for n in (6, 9, 10, 12, 40, 200)] + [
        "ab" * 60,
        "é" * 70,
    ]
    random_rows = [
        (
            rng.randint(-50, 800),
            "".join(
                rng.choice(passages)[rng.randint(0, 9) :]
                + random_text(rng, rng.randint(0, 9))
                for _ in range(4)
            ),
        )
        for _ in range(120)
    ]
    return [
        *random_rows,
        *EDGE_CASE_ROWS,
        (905, "a" * 30_000),
        (906, random_text(rng, 20_000) + "a" * 50),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 3000},
        {"shard_bytes": 3000, "hot_strings": 20},
        {"shard_bytes": 9000, "length": 13},
        {"shard_bytes": 3000, "fan_out": 5},
    ],
    ids=["one shard", "many shards", "hot anchors", "short strings", "relayed"],
)
def test_removes_only_substrings_seen_in_earlier_documents(spark, rows, options):
    result_df = remove_repeated_strings(
        documents(spark, rows, shard="x", kept=1), **options
    )
    assert normalize_rows(summary(result_df)) == normalize_rows(
        brute_force(rows, options.get("length", 50))
    )


def test_spans_and_text_match_hand_computed_example(spark):
    shared = "0123456789" * 5
    rows = [
        (1, f"{shared}é"),
        (2, f"<{shared}è>"),
        (3, shared[:49]),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_strings(
            documents(spark, rows), shard_bytes=100
        ).collect()
    }
    assert [tuple(span) for span in result[2].spans] == [(1, 52)] and result[
        2
    ].text == "<\ufffd>"
    assert [result[doc_id].n_removed for doc_id in (1, 3, 4, 5)] == [0, 0, 0, 0]


@pytest.mark.parametrize("n_targets", [1, 1024, 65_536, 100_000_000])
def test_shuffle_blocks_per_task_are_bounded_by_fan_out(n_targets):
    route = ShuffleRoute(
        np.dtype([("to", "<i4"), ("n", "<i8")]), n_targets, fan_out=1024
    )
    records = route.records(
        np.random.default_rng(0).integers(n_targets, size=70_000), np.arange(70_000)
    )
    blocks = route.send(records)
    assert (
        len(blocks) <= 1024
        and (np.sort(route.receive(blocks)[0], order="n") == records).all()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0
