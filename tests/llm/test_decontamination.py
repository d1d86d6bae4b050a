"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import pytest

from epiloom.llm.decontamination import decontaminate, find_benchmark_overlap
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text


def split_words(text):
    return [
        word.lower()
        for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        contaminated = 0 < len(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_multiple_blocks_scan_documents_once(spark):
    benchmark_df = spark.createDataFrame(
        [(n, random_text(Random(n), 40)) for n in range(30)],
        "item_id long, text string",
    )
    plan = get_physical_plan(
        find_benchmark_overlap(
            documents(spark, [(1, "text")]), benchmark_df, block_bytes=1000
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 2000, "block_bytes": 1500},
        {"block_bytes": 700, "pass_bytes": 1500},
    ],
    ids=["one block", "many blocks", "many passes"],
)
def test_overlap_matches_brute_force(spark, options):
    random = Random(0)
    items = [
        (item_id, random_text(random, size))
        for item_id, size in enumerate([1, 3, 12, 13, 14, 40, 40, 60, 80, 30, 25])
    ]
    items += [
        (11, items[5][1]),
        (5, items[5][1]),
        (12, None),
        (13, "?!"),
        (None, random_text(random, 15)),
        (14, "la " * 20),
        (15, "𝄞 \ufeff 語"),
    ]
    excerpts = [
        " ".join(text.split()[start : start + size])
        for _, text in items
        if text
        for start in (0, 2)
        for size in (12, 13, 30)
    ]
    rows = [
        (
            doc_id,
            ", ".join(
                random.choice((excerpt, excerpt.upper()))
                + " "
                + random_text(random, random.choice((0, 5, 300)))
                for excerpt in random.sample(excerpts, 3)
            ),
        )
        for doc_id in range(80)
    ]
    item_words = items[3][1].split()
    rows += [
        *EDGE_CASE_ROWS,
        (905, " ".join(item_words[:6])),
        (906, " ".join(item_words[6:])),
        (907, "la " * 30_000),
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, rows, items=1, n_words="x"), benchmark(spark, items), **options
    )
    assert normalize_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    ) == normalize_rows(brute_force(rows, items))


def test_drops_contaminated_documents_and_strips_small_overlaps(spark):
    filler = "é " * 39
    rows = [
        (1, filler + "Two, WORDS."),
        (2, "é " * 38 + "two words"),
        (3, filler),
        (4, None),
    ]
    clean_df = decontaminate(
        documents(spark, rows, n_chars=0, n_hit="mine"),
        benchmark(spark, [(1, "two words")]),
    )
    assert normalize_rows(clean_df) == normalize_rows(
        [
            (1, filler + ".", "web", 79, "mine"),
            (3, filler, "web", 78, "mine"),
            (4, None, "web", None, "mine"),
        ]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    result = find_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result["items"], result.contaminated) == (
        2,
        0,
        [],
        False,
    )
