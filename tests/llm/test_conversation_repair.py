"""Test conversation repair against an exhaustive search. All conversations are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from epiloom.llm.conversation_repair import repair_conversations, build_repair_report
from tests.llm import chats
from tests.llm.chats import group_by_conversation, expected_report, make_turns_df
from tests.llm.corpus import normalize_rows

ROLES = ["user", "user", "assistant", "assistant", "system", "tool"]
TEXTS = [
    "",
    " \n",
    "Yes.",
    "Yes.",
    "Cut of",
    *(f"Text {n}{end}" for n in range(9) for end in (".", "?\n", "!", "")),
]


def reports(rows: list[tuple], **options) -> list[tuple]:
    return [
        expected_report(*conversation, **options)
        for conversation in group_by_conversation(rows).items()
    ]


def test_repairs_gaps_duplicates_and_illegal_transitions(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 5, "user", "Hi there."),
        (1, 6, "user", "Bye."),
    ]
    (repaired,) = repair_conversations(make_turns_df(spark, rows)).collect()
    assert (repaired.gaps, repaired.duplicate, repaired.illegal) == (2, 1, 3)
    assert (repaired.cost, repaired.audit) == (10, "KKDIKR")
    assert list(map(tuple, repaired.messages)) == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (None, "assistant", ""),
        (5, "user", "Hi there."),
        (6, "assistant", "Bye."),
    ]


def test_short_conversation_repairs_match_exhaustive_search(spark):
    rows = chats.random_turns(1, [1, 2, 3, 3, 4] * 60, ROLES, TEXTS)
    report_df = build_repair_report(repair_conversations(make_turns_df(spark, rows)))
    assert (
        normalize_rows(report_df)
        == normalize_rows(reports(rows, repair=chats.exhaustive_repair))
        == normalize_rows(reports(rows))
    )


@pytest.mark.parametrize("segment_turns", [1, 7, 1024])
def test_handles_edge_cases_and_long_conversations_at_any_segment_size(
    spark, segment_turns
):
    rows = (
        chats.random_turns(2, [2, 5, 7, 8, 14, 33] * 12 + [150], ROLES, TEXTS)
        + chats.EDGE_CASE_TURNS
    )
    turns_df = make_turns_df(
        spark, rows, "position", "segment", "key", "turns", "audit"
    )
    assert normalize_rows(
        build_repair_report(repair_conversations(turns_df, segment_turns))
    ) == normalize_rows(reports(rows))


def test_skewed_conversation_of_identical_rows_is_split_into_segments(
    spark, no_broadcasts
):
    rows = [(1, 0, "user", "Again.")] * 3000 + [(2, 0, "user", "Once.")]
    repaired_df = repair_conversations(make_turns_df(spark, rows), segment_turns=100)
    assert repaired_df.agg(count("*"), F.max(length("audit"))).first() == (31, 101)
    assert normalize_rows(
        build_repair_report(repaired_df).select("duplicate", "cost", "audit")
    ) == normalize_rows([(2999, 4 * 2999 + 3, "K" + "D" * 2999 + "I"), (0, 3, "KI")])


def test_report_handles_empty_input_and_conversations_without_turns(spark):
    empty_df = make_turns_df(spark, [])
    conversations_df = make_turns_df(spark, [(4, 0, "user", "Lost.")] * 2)
    assert build_repair_report(repair_conversations(empty_df)).isEmpty()
    assert normalize_rows(
        build_repair_report(repair_conversations(empty_df), conversations_df)
    ) == normalize_rows([expected_report(4, [])])
