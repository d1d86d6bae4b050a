"""Build the prefix trie for one shard of conversations using vertical bitmaps.

Each (position, turn) pair has a posting list: an integer bitmap of the shard's conversations that have that
turn at that position. Intersecting a node's members with a posting list for the next position gives the
members of a child node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple


class ConversationSegment(NamedTuple):
    """A conversation, or one segment of a long conversation, rooted at node ``stem`` at ``first_depth``."""

    conv_id: int | None
    first_depth: int
    stem: bytes
    is_last: bool
    turns: list[bytes]
    words: list[int]


class Node(NamedTuple):
    """A shard-local trie node. ``conv_id`` is its smallest member ID and ``parent`` is its parent's index."""

    node_id: bytes
    parent: int | None
    depth: int
    conv_id: int | None
    n_convs: int
    n_words: int
    ends: list[int | None]
    goes_on: list[int | None]


def node_id(stem: bytes, trail: bytes) -> bytes:
    """Derive a node ID that is stable across shards.

    ``stem`` is the ID of the segment's root node and ``trail`` is the chained hash of the turns after it.
    """
    return sha256(stem + trail).digest() if trail else stem


def mine(segments: Sequence[ConversationSegment]) -> list[Node]:
    """Return the shard's trie nodes in depth-first order.

    The root of a continuation segment has ``n_convs`` 0 because the preceding segment already counts it.
    """
    segments = sorted(
        segments, key=lambda segment: (segment.conv_id is None, segment.conv_id or 0)
    )
    postings = defaultdict(int)
    root_bitmaps = defaultdict(int)
    end_bitmaps = defaultdict(int)
    for index, segment in enumerate(segments):
        bit = 1 << index
        root_bitmaps[segment.first_depth, segment.stem] |= bit
        end_bitmaps[segment.first_depth + len(segment.turns)] |= bit
        for posting_key in enumerate(segment.turns, segment.first_depth):
            postings[posting_key] |= bit

    nodes = []
    stack = [
        (None, depth, members, b"", 0) for (depth, _), members in root_bitmaps.items()
    ]
    while stack:
        parent, depth, members, path_hash, n_words = stack.pop()
        ended = members & end_bitmaps[depth]
        remaining = members ^ ended
        while remaining:
            segment = segments[_lowest_set_bit(remaining)]
            turn = segment.turns[depth - segment.first_depth]
            turn_words = segment.words[depth - segment.first_depth]
            child_members = members & postings[depth, turn]
            stack.append(
                (
                    len(nodes),
                    depth + 1,
                    child_members,
                    sha256(path_hash + turn).digest(),
                    turn_words,
                )
            )
            remaining ^= child_members
        ended_ids, continuing_ids = [], []
        for index in _iter_set_bits(ended):
            (ended_ids if segments[index].is_last else continuing_ids).append(
                segments[index].conv_id
            )
        first = segments[_lowest_set_bit(members)]
        n_convs = 0 if parent is None and depth else members.bit_count()
        nodes.append(
            Node(
                node_id(first.stem, path_hash),
                parent,
                depth,
                first.conv_id,
                n_convs,
                n_words,
                ended_ids,
                continuing_ids,
            )
        )
    return nodes


def compute_subtree_sizes(nodes: Sequence[Node]) -> list[int]:
    sizes = [1] * len(nodes)
    for index in reversed(range(len(nodes))):
        if nodes[index].parent is not None:
            sizes[nodes[index].parent] += sizes[index]
    return sizes


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_set_bit(bits)
        bits &= bits - 1
