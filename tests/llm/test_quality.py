"""Test quality metrics against a Python reference, and per-host boilerplate removal against hand-computed cases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from epiloom.llm.quality import QualityRules, assess_quality, filter_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents,
    random_text,
    uses_python_udf,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *metrics,
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "#|",
        "é𝄞",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.choice((3, 12, 300)))))
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (905, "a a a"),
        (906, "a a a a"),
        (907, "x y z " * 40_000),
        (908, random_text(rng, 60_000)),
    ]
    assessed_df = assess_quality(
        documents(spark, rows, n_words="x", host_key=1, boilerplate=2)
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert normalize_rows(assessed_df.select(*columns)) == normalize_rows(
        brute_force(*row) for row in rows
    )
    assert {(row.host_key, row.boilerplate) for row in assessed_df.collect()} == {
        (1, 2)
    } and not uses_python_udf(assessed_df)


def test_removes_host_boilerplate_and_drops_documents_left_too_short(
    spark, no_broadcasts
):
    rng = Random(1)
    bodies = [random_text(rng, 60) for _ in range(12)]
    boilerplate = random_text(rng, 70)
    rows = [(n, f"Page {n}:  SIGN IN!\n{bodies[n]}\n42", "a") for n in range(5)]
    rows += [(n, f"page 1 sign in\n{bodies[n]}", "b") for n in range(5, 9)]
    rows += [
        (10 + n, f"{boilerplate}\n{random_text(rng, 5)}", None) for n in range(5)
    ] + [(15, f"{boilerplate}\n{bodies[9]}", None)]
    rows += [(20 + n, bodies[10], "b") for n in range(9)] + [
        (30, "too short", "a"),
        (31, None, "a"),
    ]
    filtered_df = filter_quality(documents(spark, rows, n_chars=0, kept="mine"))

    expected = [(n, f"{bodies[n]}\n42", "a") for n in range(5)] + [
        *rows[5:9],
        (15, bodies[9], None),
        *rows[15:24],
    ]
    assert normalize_rows(filtered_df) == normalize_rows(
        (*row, len(row[1]), "mine") for row in expected
    )


def test_removes_line_only_above_max_line_share(spark):
    rows = [
        (n, f"{'menu' if n < 5 else ''}\n{random_text(Random(n), 60)}")
        for n in range(20)
    ]
    removed_counts = [
        assess_quality(documents(spark, rows), QualityRules(max_line_share=share))
        .groupBy()
        .sum("n_removed_lines")
        .first()[0]
        for share in (0.24, 0.25)
    ]
    assert removed_counts == [5, 0]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_removes_boilerplate_from_large_host_with_and_without_broadcast(
    spark, settings, broadcast_bytes
):
    settings(
        {
            "spark.epiloom.broadcastBytes": broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    bodies = [random_text(Random(n), 60) for n in range(1000)]
    passage = random_text(Random(1000), 70)
    cases = [
        (f"sign in\n{body}\n\nSign in!", f"{body}\n", 2, 60, True)
        for body in bodies[:5]
    ]
    cases += [
        (f"{passage}\n{body[:2]}", body[:2], 1, 1, False) for body in bodies[5:10]
    ]
    cases += [(f"rare\n{body}", f"rare\n{body}", 0, 61, True) for body in bodies[10:14]]
    cases += [(body, body, 0, 60, True) for body in bodies[14:]] + cases[:1] * 3
    assessed_df = assess_quality(documents(spark, enumerate(case[0] for case in cases)))
    assert normalize_rows(
        assessed_df.select(
            "text", "clean_text", "n_removed_lines", "n_words_left", "kept"
        )
    ) == normalize_rows(cases)


@pytest.mark.parametrize("spare_one_copy", [False, True])
def test_line_removal_matches_python_reference(spark, spare_one_copy):
    rng = Random(4)
    line_pool = [random_text(rng, 25) for _ in range(60)]
    template_lines = [random_text(rng, 40) for _ in range(4)]
    doc_lines = [
        [*rng.choices(line_pool, k=4), random_text(rng, rng.choice((1, 60)))]
        for _ in range(150)
    ]
    doc_lines += [[*template_lines, random_text(rng, 2)] for _ in range(20)]
    rows = [
        (n, "\n".join(lines), rng.choice(["web", None]))
        for n, lines in enumerate(doc_lines)
    ]
    docs_by_line = defaultdict(set)
    for (doc_id, _, host), lines in zip(rows, doc_lines):
        for line in lines:
            docs_by_line[host, line].add(doc_id)

    def expected_result(doc_id: int, exempt_doc_by_line: dict) -> tuple[str, bool]:
        _, text, host = rows[doc_id]
        remaining = [
            line
            for line in doc_lines[doc_id]
            if len(docs_by_line[host, line]) <= 4
            or exempt_doc_by_line.get((host, line)) == doc_id
        ]
        return "\n".join(remaining), sum(
            len(line.split()) for line in remaining
        ) >= max(20, len(text.split()) / 4)

    assessed_df = assess_quality(
        documents(spark, rows), QualityRules(spare_one_copy=spare_one_copy)
    )
    actual = {
        row[0]: row[1:]
        for row in assessed_df.selectExpr(
            "doc_id", "xxhash64(text)", "clean_text", "kept"
        ).collect()
    }
    dropped_lines = [
        key
        for key, ids in docs_by_line.items()
        if spare_one_copy and not any(expected_result(doc_id, {})[1] for doc_id in ids)
    ]
    exempt_doc_by_line = {
        key: min(docs_by_line[key], key=actual.get) for key in dropped_lines
    }
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        row[0]: expected_result(row[0], exempt_doc_by_line) for row in rows
    }
    assert sum(actual[doc_id][2] for doc_id in range(150, 170)) == 2 * spare_one_copy


def test_empty_input_returns_no_rows(spark):
    assert filter_quality(documents(spark, [])).count() == 0
