"""Build a prefix trie of conversation turns and count the tokens that prefix sharing would save.

Conversations are sharded by id, so a common first turn does not become a hot key. Each shard builds
a local trie from bitmaps, and nodes that occur in several shards are aggregated by node id.
A node is owned by the shard with its smallest conversation id, which also holds all of its ancestors.
Each shard can therefore roll up the nodes it owns into its local copies of those ancestors, and
subtree totals are the sums of these partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.llm import arrays, turn_bitmaps
from epiloom.llm.conversations import (
    SEGMENT_TURNS,
    assign_turn_positions,
    normalise_turns,
)
from epiloom.llm.digests import concat_sha256_by_group
from epiloom.llm.frames import save
from epiloom.llm.turn_bitmaps import ConversationSegment
from epiloom.operators.scaling import (
    checkpoint_with_metrics,
    join_lookup,
    join_null_safe,
)

SHARD_TURNS = 1 << 14
_SHARD_NODES_SCHEMA = (
    "shard long, index int, size int, node_id binary, parent int, depth long, conv_id long, n_convs long,"
    " n_words long, ends array<long>, goes_on array<long>"
)
_NODE_KEY = ["conv_id", "depth"]
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Ids that differ only in this many low bits are collected into one list before hashing.
_LISTED_BITS = 16


class PrefixTrie(NamedTuple):
    """A prefix trie whose nodes are keyed by their smallest member's ``conv_id`` and their ``depth``."""

    # One row per node, with parent_conv_id, n_convs, n_children, and the subtree totals n_leaves and saved_tokens.
    nodes: DataFrame
    # Maps each conversation (``member``) to the node where it ends.
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns (role and text), rooted at the empty prefix.

    A node's members are the conversations that start with its prefix. ``n_leaves`` counts the leaves of
    its subtree, including the node itself. ``saved_tokens`` is the sum over that subtree of the word count
    of each node's last turn, multiplied by its number of members minus one. Every ``conv_id`` in
    ``conversations`` is a member of the root, even if it has no turns.

    Texts of any length are read once and shuffled as SHA-256 digests. A shard holds about ``shard_turns``
    turns, and conversations longer than ``segment_turns`` are split into segments. Neither setting affects
    the result.

    Turns are ordered by turn number (nulls first), then by role, then by the SHA-256 of the text. A null role
    or text is treated as empty, null ids form one conversation that sorts last, and duplicate rows count as
    separate turns. Other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).alias("words")
    hashed_turns = normalise_turns(turns).select(
        "conv_id", "turn", "role", unhex(sha2("text", 256)).alias("digest"), word_count
    )
    hashed_turns, _ = save(hashed_turns, "turn-digests")
    short_convs, long_convs = assign_turn_positions(
        hashed_turns, ["turn", "role", "digest"], segment_turns
    )
    single_segment_cols = {
        "first_depth": lit(0).cast("long"),
        "stem": lit(b""),
        "is_last": lit(True),
    }
    segments = _build_turn_sequences(short_convs).withColumns(single_segment_cols)
    if conversations is not None:
        empty_convs = conversations.select(col("conv_id").cast("long")).subtract(
            hashed_turns.select("conv_id").distinct()
        )
        segments = segments.unionByName(
            empty_convs.withColumns(
                {"turns": array(), "words": array(), **single_segment_cols}
            )
        )
    if long_convs is not None:
        segments = segments.unionByName(
            _build_segmented_turn_sequences(long_convs, segment_turns)
        )

    nodes = _assign_node_owners(_build_shard_tries(segments, shard_turns))
    ends = nodes.select(*_NODE_KEY, explode("ends").alias("member"))
    if long_convs is not None:
        nodes = _add_later_segment_totals(nodes, segment_turns)
    schema = ", ".join(
        f"{name} long" for name in (*_NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS)
    )
    shard_totals = (
        nodes.drop("ends", "goes_on")
        .groupBy("shard")
        .applyInArrow(_sum_subtrees, schema)
    )
    totals = shard_totals.groupBy(*_NODE_KEY).agg(
        F.min("parent_conv_id"), *map(F.sum, _TOTAL_COLUMNS)
    )
    return PrefixTrie(totals.toDF(*shard_totals.columns), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated non-null ids ending at each."""
    ids = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).alias("ids")
    id_buckets = trie.ends.dropna(subset="member").groupBy(
        *_NODE_KEY, shiftright("member", _LISTED_BITS).alias("part")
    )
    digests = concat_sha256_by_group(
        id_buckets.agg(ids), _NODE_KEY, "part", "ids", ","
    ).hint("shuffle_hash")
    ends_sha256 = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return join_null_safe(trie.nodes, digests, _NODE_KEY, "left").select(
        *trie.nodes.columns, ends_sha256
    )


def _build_turn_sequences(turns: DataFrame, *keys: str) -> DataFrame:
    turn = struct(
        "position", concat("digest", col("role").cast("binary")).alias("turns"), "words"
    )
    grouped = turns.groupBy("conv_id", *keys).agg(
        sort_array(collect_list(turn)).alias("in_order")
    )
    return grouped.select("conv_id", *keys, "in_order.turns", "in_order.words")


def _build_segmented_turn_sequences(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments, each with a ``stem``: the hash chain of earlier segments' digests."""
    turns = turns.withColumn(
        "first_depth", col("position") - col("position") % segment_turns
    )
    segments, _ = save(
        _build_turn_sequences(turns, "first_depth", "n_turns"), "strands"
    )
    segment_digest = aggregate(
        "turns", lit(b""), lambda acc, turn: unhex(sha2(concat(acc, turn), 256))
    )

    def chain_digests(digests: pa.Table) -> pa.Table:
        digests = digests.sort_by("first_depth")
        prefix_hashes = accumulate(
            digests["trail"].to_pylist()[:-1], turn_bitmaps.node_id, initial=b""
        )
        return digests.drop_columns("trail").append_column(
            "stem", [list(prefix_hashes)]
        )

    digests = segments.select("conv_id", "first_depth", segment_digest.alias("trail"))
    prefix_hashes = digests.groupBy("conv_id").applyInArrow(
        chain_digests, "conv_id long, first_depth long, stem binary"
    )
    segments = segments.withColumn(
        "is_last", col("first_depth") + segment_turns >= col("n_turns")
    ).drop("n_turns")
    return join_null_safe(segments, prefix_hashes, ["conv_id", "first_depth"])


def _build_shard_tries(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Build a local trie per ``shard`` and return its nodes with their depth-first ``index`` and subtree ``size``."""
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_NODES_SCHEMA))

    def build_partition_tries(batches: arrays.Batches) -> arrays.Batches:
        for shard_id, shard_segments in enumerate(
            _split_into_shards(batches, shard_turns),
            TaskContext.get().partitionId() << 32,
        ):
            nodes = turn_bitmaps.mine(shard_segments)
            position_cols = (
                np.full(len(nodes), shard_id),
                np.arange(len(nodes)),
                turn_bitmaps.compute_subtree_sizes(nodes),
            )
            yield pa.record_batch([*position_cols, *zip(*nodes)], schema=schema)

    return save(
        segments.select(*ConversationSegment._fields).mapInArrow(
            build_partition_tries, _SHARD_NODES_SCHEMA
        ),
        "shard-tries",
    )[0]


def _split_into_shards(
    batches: arrays.Batches, shard_turns: int
) -> Iterator[list[ConversationSegment]]:
    for batch in filter(len, batches):
        boundaries = arrays.find_run_offsets(
            (batch["turns"].offsets.to_numpy()[:-1] + np.arange(len(batch)))
            // shard_turns
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield list(
                map(
                    ConversationSegment._make,
                    arrays.batches_to_rows([batch[start:end]]),
                )
            )


def _assign_node_owners(nodes: DataFrame) -> DataFrame:
    """Set each node's ``conv_id`` to the minimum across shards, and count its leaf and saved tokens in the owner only."""
    shared_nodes = nodes.groupBy("node_id").agg(
        count("*"), F.min("conv_id"), F.sum("n_convs"), F.sum(size("ends"))
    )
    shared_nodes = shared_nodes.toDF("node_id", "n", "first", "members", "n_ends")
    shared_nodes, metrics = checkpoint_with_metrics(
        shared_nodes.where("n > 1").drop("n")
    )
    min_conv_id = coalesce("first", "conv_id")
    n_members = coalesce("members", "n_convs")
    is_owned = (min_conv_id.eqNullSafe(col("conv_id")) & (col("n_convs") > 0)).cast(
        "long"
    )
    return join_lookup(
        nodes, shared_nodes, ["node_id"], "left", metrics["bytes"]
    ).select(
        *nodes.drop("node_id", "conv_id", "n_words").columns,
        min_conv_id.alias("conv_id"),
        is_owned.alias("owned"),
        (is_owned * (n_members == coalesce("n_ends", size("ends"))).cast("long")).alias(
            "n_leaves"
        ),
        (is_owned * (n_members - 1) * col("n_words")).alias("saved_tokens"),
    )


def _add_later_segment_totals(nodes: DataFrame, segment_turns: int) -> DataFrame:
    """Add the totals of the nodes a conversation owns in later segments to the last node of each earlier segment."""
    sum_cols = ("n_leaves", "saved_tokens")
    first_depth = expr(f"(depth - 1) DIV {segment_turns} * {segment_turns}").alias(
        "depth"
    )
    segment_totals = nodes.where(col("depth") > segment_turns).groupBy(
        "conv_id", first_depth
    )
    segment_totals = segment_totals.agg(*(F.sum(name).alias(name) for name in sum_cols))
    boundary_nodes = nodes.select(
        "shard", "index", "depth", explode("goes_on").alias("conv_id")
    )
    depth_desc_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    later_totals = boundary_nodes.unionByName(segment_totals, allowMissingColumns=True)
    later_totals = later_totals.withColumns(
        {name: F.sum(name).over(depth_desc_window) for name in sum_cols}
    ).dropna(subset="shard")
    later_totals = later_totals.groupBy("shard", "index").agg(
        *(F.sum(name).alias(f"later_{name}") for name in sum_cols)
    )
    updated_cols = {
        name: col(name) + coalesce(f"later_{name}", lit(0)) for name in sum_cols
    }
    return (
        nodes.join(later_totals, ["shard", "index"], "left")
        .withColumns(updated_cols)
        .select(*nodes.columns)
    )


def _sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Compute one shard's partial subtree totals using prefix sums, as subtrees are contiguous in depth-first order."""
    nodes = nodes.sort_by("index")
    subtree_starts = np.arange(len(nodes))
    subtree_ends = subtree_starts + nodes["size"].to_numpy()
    parents = nodes["parent"].fill_null(len(nodes)).to_numpy()
    columns = {name: nodes[name] for name in (*_NODE_KEY, "n_convs")}
    columns["parent_conv_id"] = nodes["conv_id"].take(nodes["parent"])
    columns["n_children"] = np.bincount(
        parents[nodes["owned"].to_numpy() == 1], minlength=len(nodes)
    )[subtree_starts]
    # Totals below a segment's root (its stem) have already been added to the previous segment.
    is_segment_root = nodes["n_convs"].to_numpy() == 0
    for name in ("n_leaves", "saved_tokens"):
        prefix_sums = arrays.lengths_to_offsets(nodes[name].to_numpy())
        columns[name] = np.where(
            is_segment_root, 0, prefix_sums[subtree_ends] - prefix_sums[subtree_starts]
        )
    return pa.table(columns)
