"""Exact substring deduplication: remove long substrings that already occur in an earlier document.

Documents are hash-partitioned into shards. Each shard is deduplicated locally with a suffix array and
an LCP array, leaving only the first occurrence of each substring to be compared across shards.

Shuffling every substring would move about 50 times the corpus size. Instead, each substring gets an
anchor (minimizer): the minimum hash of its half-length windows, so equal substrings have equal anchors.
Shards exchange anchors first, then send only the passages whose anchors occur in other shards. Anchors
are only a prefilter; every removal is verified by byte comparison. Each passage carries the suffix array
order of its substrings, so the passages for an anchor are sorted runs that can be merged by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from epiloom.llm import arrays
from epiloom.llm.frames import select_id_and_text, get_shuffle_partitions
from epiloom.llm.routes import BLOCK_SCHEMA, ShuffleRoute
from epiloom.llm.sorted_runs import Substrings, find_first_occurrences
from epiloom.llm.suffix_arrays import (
    build_lcp_array,
    sliding_uint64,
    argsort_segments,
    build_suffix_array,
)
from epiloom.operators.scaling import measure

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# Record types exchanged between shards and buckets. A zero-byte passage marks duplicates found within its shard.
_COUNT_DTYPE = np.dtype(
    [("to", "<i4"), ("shard", "<i4"), ("tag", "<u4"), ("n_strings", "<u4")]
)
_SHARED_TAG_DTYPE = np.dtype(
    [("to", "<i4"), ("bucket", "<i4"), ("tag", "<u4"), ("hot", "?")]
)
_RUN_DTYPE = np.dtype([("to", "<i4"), ("place", "<i4"), ("n_strings", "<i4")])
_PASSAGE_DTYPE = np.dtype(
    [
        *_RUN_DTYPE.descr,
        ("shard", "<i4"),
        ("doc_id", "<i8"),
        ("tag", "<u4"),
        ("n_bytes", "<i4"),
        ("n_ordered", "u1"),
    ]
)
# Cap the substrings per passage so that each sort index fits in one byte.
_MAX_PASSAGE_STRINGS = 255
# Compute anchors in chunks of this size to keep the hashes in the CPU cache.
_CHUNK_BYTES = 1 << 15
_NO_ID = np.iinfo(np.int64).max


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 50,
    shard_bytes: int = 1 << 20,
    bucket_bytes: int = 16 << 20,
    hot_strings: int = 200_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ID.

    Substrings are matched against the original input, may overlap and never cross document boundaries.
    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte
    offsets, the ``kept`` bytes, and their decoded ``text``. A character split by a span becomes U+FFFD.

    A task needs about 60 bytes of memory per input byte, for a shard of ``shard_bytes`` or a single
    larger document. One merge bucket is created per ``bucket_bytes`` of the corpus. To mitigate skew,
    anchors with more than ``hot_strings`` substrings are partitioned by individual substring. Each shard
    or bucket sends at most ``fan_out`` blocks, regardless of corpus size. These settings do not affect
    the result.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and
    rows with a null ID are excluded from matching. Other columns are ignored, and empty input returns
    no rows.
    """
    if length < 8 or fan_out < 2:
        raise ValueError(
            "Repeated strings must be at least 8 bytes long, and the fan-out at least 2."
        )
    texts = select_id_and_text(documents)
    corpus_bytes = measure(texts)
    n_buckets = max(get_shuffle_partitions(texts), corpus_bytes // bucket_bytes)
    n_shards = corpus_bytes // shard_bytes + 1
    route_specs = (
        (_COUNT_DTYPE, n_buckets),
        (_SHARED_TAG_DTYPE, n_shards),
        (_PASSAGE_DTYPE, n_buckets),
        (_RUN_DTYPE, n_shards),
    )
    stages = _DedupStages(
        length,
        n_buckets,
        hot_strings,
        *(ShuffleRoute(*spec, fan_out) for spec in route_specs),
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards).cast("long"))
    # All three passes over the shards reuse this shuffle.
    shards = (
        texts.withColumn("shard", shard_id)
        .repartition(n_buckets, "shard")
        .groupBy("shard")
    )

    def apply_per_bucket(
        blocks: DataFrame, route: ShuffleRoute, stage: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return route.deliver(blocks, n_buckets).applyInArrow(
            lambda received: stage(received), BLOCK_SCHEMA
        )

    def apply_per_shard(
        blocks: DataFrame,
        route: ShuffleRoute,
        stage: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        return shards.cogroup(route.deliver(blocks, n_buckets)).applyInArrow(
            lambda rows, received: stage(rows, received), schema
        )

    anchor_counts = shards.applyInArrow(
        lambda rows: stages.count_anchors(rows), BLOCK_SCHEMA
    )
    shared_anchors = apply_per_bucket(
        anchor_counts, stages.counts, stages.find_shared_anchors
    )
    passages = apply_per_shard(
        shared_anchors, stages.shared, stages.sort_shard, BLOCK_SCHEMA
    )
    result = apply_per_shard(
        apply_per_bucket(passages, stages.passages, stages.merge_shards),
        stages.repeats,
        stages.cut,
        _RESULT_SCHEMA,
    )
    return result.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        "spans",
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


class _Shard:
    """A shard's concatenated texts, sorted so that offsets are deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.ids = rows["doc_id"]
        self.data, self.offsets = arrays.unpack_binary_array(rows["text"])
        # Count only substrings that lie within a single document with a non-null ID.
        n_strings = (
            np.maximum(np.diff(self.offsets) - length + 1, 0)
            * self.ids.is_valid().to_numpy()
        )
        self._n_strings, self._length = n_strings, length

    def places(self) -> np.ndarray:
        return arrays.concat_ranges(self.offsets[:-1], self._n_strings)

    def id_of_places(self) -> np.ndarray:
        return np.repeat(self.ids.fill_null(_NO_ID).to_numpy(), self._n_strings)

    def anchor_runs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``positions`` into bounded runs that share an anchor, and return the run offsets and anchors."""
        chunk_offsets = np.append(
            np.searchsorted(positions, np.arange(0, len(self.data), _CHUNK_BYTES)),
            len(positions),
        )
        anchors = np.empty(len(positions), np.uint64)
        for start, end in pairwise(np.unique(chunk_offsets)):
            first, last = positions[start], positions[end - 1]
            anchors[start:end] = self._anchors(
                self.data[first : last + self._length]
            ).take(positions[start:end] - first)
        run_offsets = arrays.find_run_offsets(
            anchors, positions - np.arange(len(positions))
        )
        n_parts = -(-np.diff(run_offsets) // _MAX_PASSAGE_STRINGS)
        starts = np.repeat(
            run_offsets[:-1], n_parts
        ) + _MAX_PASSAGE_STRINGS * arrays.concat_ranges(np.zeros_like(n_parts), n_parts)
        return np.append(starts, len(positions)), arrays.splitmix64(anchors[starts])

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        n_words = max(self._length // 16, 1)
        words = sliding_uint64(chunk, self._length)
        hashes = np.zeros(len(words) - 8 * n_words, np.uint64)
        for word_index in range(n_words):
            hashes += words[8 * word_index :][: len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        window = 1
        target_window = self._length - 8 * n_words + 1
        while step := min(window, target_window - window):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window = window + step
        return hashes


@dataclass(frozen=True)
class _DedupStages:
    """The five deduplication stages, each run per shard or per bucket, and the four shuffle routes between them."""

    length: int
    n_buckets: int
    hot_strings: int
    counts: ShuffleRoute
    shared: ShuffleRoute
    passages: ShuffleRoute
    repeats: ShuffleRoute

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, self.length)
        run_offsets, anchors = shard.anchor_runs(shard.places())
        addresses, address_indices = np.unique(
            self._address(anchors), return_inverse=True
        )
        n_strings = np.bincount(address_indices, np.diff(run_offsets), len(addresses))
        return self.counts.send(
            self.counts.records(addresses >> 32, shard.number, addresses, n_strings)
        )

    def find_shared_anchors(self, blocks: pa.Table) -> pa.Table:
        """Find anchors that occur in multiple shards and report them to each of those shards."""
        records = self.counts.receive(blocks)[0]
        _, anchor_indices, n_shards = np.unique(
            records["tag"], return_inverse=True, return_counts=True
        )
        is_hot = np.bincount(anchor_indices, records["n_strings"]) > self.hot_strings
        responses = self.shared.records(
            records["shard"], records["to"], records["tag"], is_hot[anchor_indices]
        )
        return self.shared.send(responses[n_shards[anchor_indices] > 1])

    def sort_shard(self, rows: pa.Table, shared_blocks: pa.Table) -> pa.Table:
        """Find duplicates within the shard and route cross-shard candidates to the merge buckets."""
        shard = _Shard(rows, self.length)
        positions = shard.places()
        doc_ids = shard.id_of_places()
        ranks, is_repeated_rank = self._rank_strings(shard.data)
        string_ranks = ranks.take(positions)
        is_duplicate = np.zeros(len(positions), bool)
        repeated = np.flatnonzero(is_repeated_rank.take(string_ranks))
        is_duplicate[repeated] = doc_ids[repeated] > _min_by_group(
            string_ranks[repeated], doc_ids[repeated]
        ).take(string_ranks[repeated])
        default_bucket = shard.number % self.n_buckets
        local_duplicates = self.passages.records(
            default_bucket,
            *_find_consecutive_runs(positions[is_duplicate]),
            shard.number,
            0,
            0,
            0,
            0,
        )

        run_offsets, anchors = shard.anchor_runs(positions)
        shared_tags = self.shared.receive(shared_blocks)[0]
        shared_addresses = (
            shared_tags["bucket"].astype(np.int64) << 32 | shared_tags["tag"]
        )
        addresses = self._address(anchors)
        is_hot = _isin(addresses, shared_addresses[shared_tags["hot"]])
        is_unresolved = (
            np.diff(arrays.lengths_to_offsets(~is_duplicate)[run_offsets]) > 0
        )
        candidate_runs = np.flatnonzero(
            _isin(addresses, shared_addresses) & ~is_hot & is_unresolved
        )
        hot_indices = np.flatnonzero(
            np.repeat(is_hot, np.diff(run_offsets)) & ~is_duplicate
        )

        starts = np.append(run_offsets[candidate_runs], hot_indices)
        counts = np.append(
            np.diff(run_offsets)[candidate_runs], np.ones_like(hot_indices)
        )
        addresses = np.append(
            addresses[candidate_runs],
            self._address(self._hash_strings(shard.data, positions[hot_indices])),
        )
        fields = (
            positions[starts],
            counts,
            shard.number,
            doc_ids[starts],
            addresses,
            counts + self.length - 1,
            counts,
        )
        records = np.append(
            local_duplicates, self.passages.records(addresses >> 32, *fields)
        )
        records = records.take(np.argsort(records["to"], kind="stable"))
        text = shard.data.take(
            arrays.concat_ranges(records["place"], records["n_bytes"])
        )
        return self.passages.send(
            records,
            text,
            argsort_segments(ranks, records["place"], records["n_ordered"]),
        )

    def merge_shards(self, blocks: pa.Table) -> pa.Table:
        """Find substrings that occur in an earlier document and report them to their source shards."""
        passages, text, suffix_order = self.passages.receive(blocks)
        text_offsets = arrays.lengths_to_offsets(passages["n_bytes"])
        order_offsets = arrays.lengths_to_offsets(passages["n_ordered"])

        # Exact duplicates of a passage from an earlier document can skip the binary search.
        text_codes = (
            arrays.build_binary_array(text, text_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate_passage = (passages["n_bytes"] == 0) | (
            passages["doc_id"]
            > _min_by_group(text_codes, passages["doc_id"])[text_codes]
        )
        duplicate_runs = [
            self.repeats.records(
                passages["shard"], passages["place"], passages["n_strings"]
            )[is_duplicate_passage]
        ]
        for batch in self._rivals(passages, np.flatnonzero(~is_duplicate_passage)):
            counts = passages["n_strings"][batch]
            passage_indices = np.repeat(batch, counts)
            local_offsets = arrays.concat_ranges(np.zeros_like(counts), counts)
            batch_order = suffix_order.take(
                arrays.concat_ranges(order_offsets[batch], counts)
            )
            is_duplicate = self._has_earlier(
                passages[batch], text, text_offsets[batch], batch_order
            )
            passage_indices = passage_indices[is_duplicate]
            local_offsets = local_offsets[is_duplicate]
            run_offsets = arrays.find_run_offsets(
                passage_indices, local_offsets - np.arange(len(local_offsets))
            )
            run_passages = passages[passage_indices[run_offsets[:-1]]]
            duplicate_runs.append(
                self.repeats.records(
                    run_passages["shard"],
                    run_passages["place"] + local_offsets[run_offsets[:-1]],
                    np.diff(run_offsets),
                )
            )
        return self.repeats.send(np.concatenate(duplicate_runs))

    def cut(self, rows: pa.Table, duplicate_blocks: pa.Table) -> pa.Table:
        shard = _Shard(rows, self.length)
        runs = self.repeats.receive(duplicate_blocks)[0]
        starts = runs["place"].astype(np.int64)
        doc_indices = np.searchsorted(shard.offsets, starts, "right") - 1
        starts, ends, doc_indices = arrays.merge_spans(
            starts, starts + runs["n_strings"] + self.length - 1, doc_indices
        )
        keep_mask = np.ones(len(shard.data), bool)
        keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(doc_indices, np.arange(len(shard.offsets)))
        spans = pa.StructArray.from_arrays(
            list(np.stack([starts, ends]) - shard.offsets[doc_indices]),
            ["start", "end"],
        )
        kept_offsets = (
            shard.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(shard.offsets),
                "spans": arrays.build_list_array(spans, span_offsets),
                "kept": arrays.build_binary_array(shard.data[keep_mask], kept_offsets),
            }
        )

    def _rank_strings(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense rank of the substring at each byte offset, and a mask of ranks that occur more than once."""
        suffix_array = build_suffix_array(data)
        is_new_rank = build_lcp_array(data, suffix_array, self.length) < self.length
        sorted_ranks = np.cumsum(is_new_rank, dtype=np.int32)
        ranks = np.empty(len(data), np.int32)
        is_repeated_rank = np.zeros(len(data) + 1, bool)
        ranks[suffix_array], is_repeated_rank[sorted_ranks[~is_new_rank]] = (
            sorted_ranks,
            True,
        )
        return ranks, is_repeated_rank

    def _rivals(
        self, passages: np.ndarray, indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of indices of passages that share an anchor.

        Indices are sorted by anchor tag, then document ID. An anchor is never split across batches.
        """
        indices = indices[
            np.lexsort((passages["doc_id"][indices], passages["tag"][indices]))
        ]
        group_sizes = np.diff(arrays.find_run_offsets(passages["tag"][indices]))
        candidates = indices[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        string_offsets = arrays.lengths_to_offsets(passages["n_strings"][candidates])[
            arrays.lengths_to_offsets(group_sizes)[:-1]
        ]
        for start, end in pairwise(
            arrays.find_run_offsets(
                np.repeat(string_offsets // max(self.hot_strings, 1), group_sizes)
            )
        ):
            yield candidates[start:end]

    def _has_earlier(
        self,
        passages: np.ndarray,
        text: np.ndarray,
        text_offsets: np.ndarray,
        suffix_order: np.ndarray,
    ) -> np.ndarray:
        """Return a mask, in text order, of the substrings that also occur in an earlier document.

        ``suffix_order`` is the order of each passage's substrings in its shard's suffix array.
        """
        counts = passages["n_strings"].astype(np.int64)
        substrings = Substrings(
            text, np.repeat(text_offsets, counts) + suffix_order, self.length
        )
        doc_ids = np.repeat(passages["doc_id"], counts)
        text_order_indices = (
            np.repeat(arrays.lengths_to_offsets(counts)[:-1], counts) + suffix_order
        )
        is_duplicate = np.empty(len(suffix_order), bool)
        is_duplicate[text_order_indices] = doc_ids > doc_ids.take(
            find_first_occurrences(substrings, counts, passages["tag"])
        )
        return is_duplicate

    def _hash_strings(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        words = sliding_uint64(data)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = arrays.splitmix64(hashes + words.take(positions + offset))
        return hashes

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket ID into the high 32 bits, and a tag that distinguishes its hashes into the low 32 bits."""
        buckets = (hashes >> np.uint64(32)) % np.uint64(self.n_buckets)
        return (buckets << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).astype(
            np.int64
        )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(
        groups.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(min_values, groups, np.ascontiguousarray(values))
    return min_values


def _isin(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but several times faster on hashes. Values must be non-negative."""
    lookup_values = np.sort(np.append(lookup_values, -1))
    return (
        lookup_values.take(np.searchsorted(lookup_values, values), mode="clip")
        == values
    )


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive positions."""
    run_offsets = arrays.find_run_offsets(positions - np.arange(len(positions)))
    return positions[run_offsets[:-1]], np.diff(run_offsets)
