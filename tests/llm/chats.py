"""Synthetic conversations and pure-Python reference implementations for the tests."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiloom.sources.inline import create_inline_df

WHITESPACE = " \t\n\x0b\x0c\r"
EDGE_CASE_TURNS = [
    (900, None, None, None),
    (901, 0, "user", "Twice."),
    (901, 0, "user", "Twice."),
    (901, 0, "assistant", "A tie\x0b"),
    (901, None, "", "Ünï\x00cödé 𝄞!\t"),
    (901, -7, "User", "\u00a0"),
    (902, 5, "user", "very long " * 200_000),
    (902, 1 << 40, "agent", "Far away?"),
    (None, 0, "user", "Twice."),
    (None, 1, "system", "No id."),
    (-3, 0, "user", "Twice."),
]


def make_turns_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    turns = create_inline_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(conflicting_columns, lit("in the way"))
    ).repartition(3)


def random_turns(
    seed: int, lengths: Iterable[int], roles: list[str], texts: list[str]
) -> list[tuple]:
    rng = Random(seed)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id, length in enumerate(lengths)
        for turn in rng.sample(range(length + 2), length)
    ]


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def group_by_conversation(
    rows: Iterable[tuple], text_sort_key=str.encode
) -> dict[int | None, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(
            key=lambda row: (
                row[0] is not None,
                row[0] or 0,
                row[1].encode(),
                text_sort_key(row[2]),
            )
        )
    return grouped


def find_turn_errors(turns: list[tuple]) -> list[str | None]:
    errors, seen = [], set()
    for _, role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        errors.append(next(error for error, matches in checks.items() if matches))
        seen.add((role, text))
    return errors


def candidate_edits(
    turns: list[tuple], errors: list[str | None], index: int
) -> Iterator[tuple[int, str, tuple, int]]:
    """Yield each possible edit at turn ``index`` as (cost, operation code, emitted messages, next turn index)."""
    for role in ("user", "assistant"):
        yield 3, "I", ((role, ""),), index
    if index < len(turns):
        (_, role, text), penalty = turns[index], 3 * (errors[index] == "truncated")
        yield 4, "D", (), index + 1
        if errors[index] in (None, "truncated"):
            yield penalty, "K", ((role, text),), index + 1
            yield from (
                (3 + penalty, "R", ((new_role, text),), index + 1)
                for new_role in ("user", "assistant")
            )


def is_valid_role_sequence(initials: str) -> bool:
    return bool(re.fullmatch("(s?(ua)+)?", initials))


def exhaustive_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair by brute force, pruning edit sequences that cost more than deleting every turn."""
    errors = find_turn_errors(turns)

    def enumerate_repairs(
        index: int, cost: int, audit: str, messages: tuple
    ) -> Iterator[tuple]:
        if index == len(turns) and is_valid_role_sequence(
            "".join(role[:1] or "?" for role, _ in messages)
        ):
            yield cost, audit, messages
        for edit_cost, op, added, next_index in candidate_edits(turns, errors, index):
            if cost + edit_cost <= 4 * len(turns):
                yield from enumerate_repairs(
                    next_index, cost + edit_cost, audit + op, messages + added
                )

    return min(enumerate_repairs(0, 0, "", ()))


def plain_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair by recursion over full audit strings, memoized on the shortest equivalent role prefix."""
    errors = find_turn_errors(turns)

    @functools.cache
    def find_best_repair(index: int, initials: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and is_valid_role_sequence(initials)
            else []
        )
        for cost, op, added, next_index in candidate_edits(turns, errors, index):
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            next_n_inserted = n_inserted + 1 if op == "I" else 0
            if next_n_inserted < 3 and any(
                is_valid_role_sequence(next_initials + suffix)
                for suffix in ("", "a", "ua")
            ):
                rest = find_best_repair(
                    next_index, re.sub(".*u", "u", next_initials), next_n_inserted
                )
                candidates.append((cost + rest[0], op + rest[1], added + rest[2]))
        return min(candidates, default=(1 << 30, "", ()))

    return find_best_repair(0, "", 0)


def expected_report(
    conv_id: int | None, turns: list[tuple], repair=plain_repair
) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    errors = find_turn_errors(turns)
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, messages = repair(turns)
    error_counts = map(errors.count, ("blank", "duplicate", "truncated"))
    return (
        conv_id,
        n_missing_turns,
        *error_counts,
        n_invalid_transitions,
        cost,
        audit,
        hex_digest("\n".join(map(":".join, messages))),
    )


def expected_nodes(conversations: dict[int | None, list[tuple]]) -> list[tuple]:
    """Compute the expected trie nodes directly from their definition."""
    paths = {
        conv_id: tuple(turn[1:] for turn in turns)
        for conv_id, turns in conversations.items()
    }
    ids_by_node = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id in sorted(paths, key=lambda conv_id: (conv_id is None, conv_id or 0)):
        for depth in range(len(paths[conv_id]) + 1):
            ids_by_node[paths[conv_id][:depth]].append(conv_id)
    for node in ids_by_node:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    saved_tokens = {
        node: (len(ids_by_node[node]) - 1)
        * len(re.findall(f"[^{WHITESPACE}]+", node[-1][1]))
        for node in ids_by_node
        if node
    }
    return [
        (
            ids[0],
            len(node),
            ids_by_node[node[:-1]][0] if node else None,
            len(ids),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(saved_tokens.get(descendant, 0) for descendant in subtrees[node]),
            hex_digest(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if conv_id is not None and paths[conv_id] == node
                )
            ),
        )
        for node, ids in ids_by_node.items()
    ]
