"""The operators of several steps give the same rows if all executors are lost between the steps."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from epiloom.llm.conversation_repair import repair_conversations, build_repair_report
from epiloom.llm.exact_duplicates import find_exact_duplicates
from epiloom.llm.near_duplicates import cluster_near_duplicates
from epiloom.llm.prefix_trie import build_prefix_trie, with_end_digests
from epiloom.llm.queries import tokenize_and_pack
from epiloom.llm.tokens import Tokenization
from tests.llm import chats
from tests.llm.corpus import normalize_rows, documents, random_text
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture
def losses(spark, monkeypatch) -> list[str]:
    steps = []
    for owner, name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):

        def losing(*args, step=getattr(owner, name), **kwargs):
            result = step(*args, **kwargs)
            simulate_executor_loss(spark)
            steps.append(step.__name__)
            return result

        monkeypatch.setattr(owner, name, losing)
    return steps


def test_classes_and_places_survive(spark, losses):
    texts = [random_text(Random(n), 100) for n in range(10)]
    corpus = documents(
        spark,
        [
            (10 * copy + n, text + " more" * copy)
            for copy in range(3)
            for n, text in enumerate(texts)
        ],
    )
    assert normalize_rows(cluster_near_duplicates(corpus)) == normalize_rows(
        (doc_id, doc_id % 10, 3) for doc_id in range(30)
    )

    placed = tokenize_and_pack(corpus, Tokenization(sequence_length=128))
    before = normalize_rows(placed)
    simulate_executor_loss(spark)
    assert normalize_rows(placed.select("*")) == before and {
        "checkpoint",
        "parquet",
    } <= set(losses)


def test_owners_survive_between_the_passes_of_spilled_tries(spark, losses):
    corpus = documents(spark, [(n, random_text(Random(n % 30), 50)) for n in range(90)])
    found = find_exact_duplicates(corpus, trie_bytes=2500).select(
        "doc_id", "keep_id", "group_size"
    )
    assert (
        normalize_rows(found) == normalize_rows((n, n % 30, 3) for n in range(90))
        and losses.count("parquet") > 1
    )


def test_repairs_and_tries_of_divided_conversations_survive(spark, losses):
    # The turns are made up.
    rows = chats.random_turns(
        5, [2, 4, 9] * 4, ["user", "assistant"], ["Yes.", "No", "Why not?"]
    )
    turns = chats.make_turns_df(spark, rows)
    conversations = chats.group_by_conversation(rows)
    reports = [
        chats.expected_report(*conversation) for conversation in conversations.items()
    ]
    assert normalize_rows(
        build_repair_report(repair_conversations(turns, segment_turns=4))
    ) == normalize_rows(reports)
    assert normalize_rows(
        with_end_digests(build_prefix_trie(turns, segment_turns=4))
    ) == normalize_rows(chats.expected_nodes(conversations))
