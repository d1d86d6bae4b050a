"""Clustering and removal of exact and near-duplicate documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from epiloom.functions.numbers import sum_or_zero
from epiloom.llm import arrays
from epiloom.llm.arrays import Batches
from epiloom.llm.components import connected_components
from epiloom.llm.frames import (
    select_id_and_text,
    restore,
    save,
    pack_passthrough_columns,
    broadcast_with_code,
    get_shuffle_partitions,
    text_or_empty,
)
from epiloom.llm.weighted_minhash import (
    HASH_BITS,
    Shingles,
    TfIdf,
    compute_band_keys,
    build_shingles,
    find_spanning_edges,
)
from epiloom.operators.bloom import might_contain
from epiloom.operators.scaling import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    is_broadcastable,
    join_lookup,
)

_BATCH_BYTES = 2 << 20
_TASK_BYTES = 16 << 20
# Memory per common shingle in a task's TF-IDF lookup table.
_ENTRY_BYTES = 32
# Returns the TF-IDF model for a batch of texts.
TfIdfFactory = Callable[[pa.RecordBatch], TfIdf]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and LSH settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    Shingles are weighted by ``(1 + ln tf) * ln(1 + N / df)`` over all ``N`` distinct texts, which
    down-weights boilerplate. ``df`` is exact but floored at ``rare_count``; otherwise the shingles
    introduced by an edit, being the rarest, would outweigh those that two duplicates share.
    ``rare_share`` raises that floor to a fraction of ``N``.

    As a cluster of near duplicates grows, its shingles become common and lose weight relative to the
    edits. A text with at least ``copied_share`` of its words in common shingles, or in short gaps between
    them, is therefore treated as a copy of a common text rather than a page with boilerplate. Two such copies
    also match if they reach the threshold with TF-only weights (``1 + ln tf``), which are independent of cluster
    size. This check is repeated on shingles of ``copy_words`` words, since one edit changes every shingle covering it.

    With the default bands, a pair at the threshold becomes a candidate with probability 0.999.
    Buckets are compared in tiles of about ``tile_bytes``; this setting does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.0
    rare_count: int = 50
    n_bands: int = 24
    band_size: int = 6
    tile_bytes: int = 2 << 20
    copied_share: float = 0.9
    copy_words: int = 2


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster id (``class_id``) and cluster row count (``class_size``).

    A cluster is a connected component of identical or matching texts, identified by its smallest ``doc_id``.

    Null text is treated as empty. Texts with no words are clustered only with identical texts, a text shorter
    than a shingle forms a single shingle, and long texts are never truncated. Duplicate rows are preserved. Rows
    with a null id are clustered as usual; a cluster containing only such rows has a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    rows = select_id_and_text(documents).select(
        "doc_id", _text_digest().alias("digest")
    )
    return join_lookup(
        rows, _build_clusters(documents, similarity), ["digest"], "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    If several rows share that id, a single row with the smallest text digest is kept.
    """
    rows = pack_passthrough_columns(documents, "doc_id", "text").withColumn(
        "digest", _text_digest()
    )
    rows = join_lookup(rows, _build_clusters(documents, similarity), ["digest"], "left")
    is_representative = col("class_size").isNull() | (
        col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    )
    # Only rows with the same id and text need a shuffle to deduplicate.
    unique_rows = rows.filter(is_representative & ~coalesce("repeats", lit(False)))
    deduplicated_rows = rows.filter(is_representative & col("repeats")).dropDuplicates(
        ["digest"]
    )
    return restore(unique_rows.unionByName(deduplicated_rows), documents, col("text"))


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _build_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a lookup table from text digest to cluster, omitting single-row clusters."""
    size_aggs = {"n_texts": count("*"), "n_bytes": sum_or_zero(octet_length("text"))}
    texts, metrics = save(_deduplicate_texts(documents), "texts", **size_aggs)
    roots = _find_component_roots(
        *_prepare_tfidf_weighting(texts.select("node", "text"), similarity, **metrics),
        similarity,
    )
    members = (
        texts.drop("text")
        .join(roots, "node", "left")
        .filter(col("root").isNotNull() | (col("n_rows") > 1))
    )
    members = checkpoint(members.withColumn("root", coalesce("root", "node")))
    representative = F.min(struct(isnull("first_id"), "first_id", "digest"))
    clusters = members.groupBy("root").agg(
        representative.alias("leader"), F.sum("n_rows").alias("class_size")
    )
    return checkpoint(
        members.join(checkpoint(clusters), "root").select(
            "digest",
            col("leader.first_id").alias("class_id"),
            "class_size",
            (col("digest") == col("leader.digest")).alias("leads"),
            "repeats",
        )
    )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a node id, its smallest ``doc_id`` and its row count."""
    rows = select_id_and_text(documents).withColumn("digest", _text_digest())
    counts_by_id = rows.groupBy("digest", "doc_id").count()
    digest_stats = counts_by_id.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.sum("count").alias("n_rows"),
        (F.max("count") > 1).alias("repeats"),
    )
    rows = join_lookup(
        rows, checkpoint(digest_stats.filter(col("n_rows") > 1)), ["digest"], "left"
    )
    rows = rows.filter(
        col("n_rows").isNull() | col("doc_id").eqNullSafe(col("first_id"))
    ).select(
        "digest",
        col("doc_id").alias("first_id"),
        coalesce("n_rows", lit(1)).alias("n_rows"),
        coalesce("repeats", lit(False)).alias("repeats"),
        "text",
    )
    distinct_texts = rows.filter(~col("repeats")).unionByName(
        rows.filter("repeats").dropDuplicates(["digest"])
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _prepare_tfidf_weighting(
    texts: DataFrame, similarity: SimilarityConfig, n_texts: int, n_bytes: int
) -> tuple[DataFrame, TfIdfFactory]:
    """Return the texts and a factory that gives tasks the document frequencies of common shingles.

    The frequency table is broadcast if it is small enough. Otherwise it is joined to the shingles that
    pass its Bloom filter, and the matching entries are attached to each text.
    """
    base_tf_idf = TfIdf(
        max(n_texts, 1), max(similarity.rare_share * n_texts, similarity.rare_count, 1)
    )
    common_shingles = _find_common_shingles(
        texts, similarity.shingle_words, base_tf_idf.rare_limit, n_bytes
    )
    common_shingles, metrics = save(common_shingles, "common-shingles", n=count("*"))
    if is_broadcastable(common_shingles, size_bytes := _ENTRY_BYTES * metrics["n"]):
        broadcast_tf_idf = broadcast_with_code(
            texts.sparkSession, base_tf_idf.listing(*common_shingles.toArrow().columns)
        )
        return texts, lambda batch: broadcast_tf_idf.value

    def hash_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            shingles = build_shingles(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "hashes": arrays.build_list_array(
                        shingles.hashes, shingles.offsets
                    ),
                }
            )

    node_shingles = texts.mapInArrow(
        hash_shingles, "node long, hashes array<long>"
    ).selectExpr("node", "explode(hashes) hash")
    node_shingles, _ = save(
        node_shingles.filter(might_contain(common_shingles, ["hash"], metrics["n"])),
        "held-shingles",
    )
    entries = collect_list(struct("hash", "texts")).alias("common")
    entries_by_node = (
        join_lookup(node_shingles, common_shingles, ["hash"], size=size_bytes)
        .groupBy("node")
        .agg(entries)
    )
    texts, _ = save(texts.join(entries_by_node, "node", "left"), "weighted-texts")
    return texts, lambda batch: base_tf_idf.listing(
        *batch["common"].flatten().flatten()
    )


def _find_common_shingles(
    texts: DataFrame, n_words: int, rare_limit: float, n_bytes: int
) -> DataFrame:
    """Return the ``hash`` and exact document frequency (``texts``) of shingles in more than ``rare_limit`` texts.

    Counts are pre-aggregated within each batch and shuffled as one list per hash range.
    """
    n_ranges = max(get_shuffle_partitions(texts), n_bytes // (_TASK_BYTES // 2))
    range_width = (1 << HASH_BITS) // n_ranges + 1

    def count_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            hashes, counts = np.unique(
                build_shingles(batch["text"], n_words).hashes, return_counts=True
            )
            offsets = arrays.find_run_offsets(hashes // range_width)
            list_columns = {
                "hashes": arrays.build_list_array(hashes, offsets),
                "counts": arrays.build_list_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                {"range": hashes[offsets[:-1]] // range_width, **list_columns}
            )

    def merge_counts(group: pa.Table) -> pa.Table:
        hashes, counts = (
            group[name].combine_chunks().flatten().to_numpy()
            for name in ("hashes", "counts")
        )
        hashes, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.table({"hash": hashes, "texts": totals}).filter(totals > rare_limit)

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "range long, hashes array<long>, counts array<int>"
    )
    return (
        partial_counts.repartition(n_ranges, "range")
        .groupBy("range")
        .applyInArrow(merge_counts, "hash long, texts long")
    )


def _find_component_roots(
    texts: DataFrame, tf_idf_factory: TfIdfFactory, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of matching texts that share an LSH bucket.

    Large buckets are split into blocks, each compared internally and against the bucket's leader (its smallest node).
    This connects a bucket of mutual duplicates in linear time. A second pass compares members that are
    still disconnected from the leader against every block, so no match is missed.
    """
    members, metrics = checkpoint_with_metrics(
        _assign_buckets(texts, tf_idf_factory, similarity), most=F.max("n_blocks")
    )
    own_block = _block_id(col("n_blocks"))
    blocks = when(col("node") == col("leader"), _all_block_ids("n_blocks")).otherwise(
        array(own_block)
    )
    tiles = members.select("bucket", "node", "bytes", explode(blocks).alias("block"))
    roots = connected_components(
        _verify_candidate_pairs(texts, tiles, tf_idf_factory, similarity)
    )
    if (metrics["most"] or 0) <= 1:
        return roots

    large_buckets = members.filter(col("n_blocks") > 1).join(roots, "node", "left")
    large_buckets = checkpoint(
        large_buckets.withColumn("root", coalesce("root", "node"))
    )
    leader_roots = large_buckets.filter(col("node") == col("leader")).select(
        "bucket", col("root").alias("leading_root")
    )
    large_buckets = large_buckets.join(leader_roots, "bucket").withColumn(
        "apart", col("root") != col("leading_root")
    )
    unmatched_block_counts = (
        large_buckets.filter("apart")
        .groupBy("bucket")
        .agg(_n_blocks(similarity).alias("n_apart"))
    )
    member_blocks = transform(
        _all_block_ids("n_apart"), lambda other_block: xxhash64(other_block, own_block)
    )
    unmatched_blocks = transform(
        _all_block_ids("n_blocks"),
        lambda other_block: xxhash64(_block_id(col("n_apart")), other_block),
    )
    blocks = when(col("apart"), array_union(member_blocks, unmatched_blocks)).otherwise(
        member_blocks
    )
    tiles = large_buckets.join(checkpoint(unmatched_block_counts), "bucket").select(
        "bucket", "node", "bytes", explode(blocks).alias("block")
    )
    return connected_components(
        _verify_candidate_pairs(texts, tiles, tf_idf_factory, similarity).union(roots)
    )


def _assign_buckets(
    texts: DataFrame, tf_idf_factory: TfIdfFactory, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each LSH bucket with at least two texts, deduplicating buckets with identical members.

    Copies of a common text are also bucketed by their shorter ``copy_words`` shingles.
    """
    band_params = similarity.n_bands, similarity.band_size

    def compute_bucket_keys(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES // 4):
            shingles = build_shingles(batch["text"], similarity.shingle_words)
            tf_idf = tf_idf_factory(batch)
            keys = compute_band_keys(shingles, tf_idf.weights(shingles), *band_params)
            is_copy = (
                tf_idf.common_share(shingles, similarity.shingle_words)
                >= similarity.copied_share
            )
            tf_keys = keys.copy()
            if is_copy.any():
                copy_shingles = build_shingles(
                    batch["text"].filter(is_copy), similarity.copy_words
                )
                tf_keys[is_copy] = compute_band_keys(
                    copy_shingles, copy_shingles.plain_weights(), *band_params
                )
            key_mask = np.hstack([np.ones(keys.shape, bool), tf_keys != keys])
            buckets = arrays.build_list_array(
                np.hstack([keys, tf_keys])[key_mask],
                np.append(0, np.cumsum(key_mask.sum(axis=1))),
            )
            signatures = pa.record_batch(
                {"node": batch["node"], "bytes": batch["bytes"], "buckets": buckets}
            )
            yield signatures.filter(np.diff(shingles.offsets) > 0)

    # Apply a minimum size, since short texts cost more to compare than their byte length suggests.
    effective_bytes = (
        greatest(octet_length("text"), lit(2048)).cast("long").alias("bytes")
    )
    signatures = texts.select("*", effective_bytes).mapInArrow(
        compute_bucket_keys, "node long, bytes long, buckets array<long>"
    )
    members = save(signatures, "bands")[0].select(
        "node", "bytes", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        bit_xor(xxhash64("node")).alias("membership"),
        _n_blocks(similarity).alias("n_blocks"),
    )
    buckets = buckets.filter(col("leader") < col("last")).groupBy(
        "leader", "membership", "n_blocks"
    )
    return members.join(
        checkpoint(buckets.agg(F.min("bucket").alias("bucket")).drop("membership")),
        "bucket",
    )


def _n_blocks(similarity: SimilarityConfig) -> Column:
    """Return a group's number of tile-sized blocks, capped so that a few very long texts stay together."""
    return least(
        ceil(F.sum("bytes") / similarity.tile_bytes), ceil(count("*") / 2)
    ).cast("long")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), n_blocks)


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(n_blocks_col) - 1)


def _verify_candidate_pairs(
    texts: DataFrame,
    tiles: DataFrame,
    tf_idf_factory: TfIdfFactory,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that span the matching texts in each tile, verified by exact weighted Jaccard similarity."""

    def find_tile_edges(
        shingles: Shingles,
        weights: np.ndarray,
        tile_ids: np.ndarray,
        node_ids: np.ndarray,
    ) -> pa.RecordBatch:
        bounds = arrays.find_run_offsets(tile_ids).tolist()
        pairs = []
        for start, end in zip(bounds, bounds[1:]):
            offsets = shingles.offsets[start : end + 1]
            tile_slice = slice(offsets[0], offsets[-1])
            edges = find_spanning_edges(
                shingles.hashes[tile_slice],
                weights[tile_slice],
                offsets - offsets[0],
                similarity.threshold,
            )
            pairs += [(start + a, start + b) for a, b in edges]
        a, b = node_ids[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.record_batch({"a": a, "b": b})

    def find_edges(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_group(
            batches, "tile", "text", _BATCH_BYTES // 2
        ):
            shingles = build_shingles(batch["text"], similarity.shingle_words)
            tf_idf = tf_idf_factory(batch)
            tile_ids = batch["tile"].to_numpy()
            node_ids = batch["node"].to_numpy()
            yield find_tile_edges(
                shingles, tf_idf.weights(shingles), tile_ids, node_ids
            )
            is_copy = (
                tf_idf.common_share(shingles, similarity.shingle_words)
                >= similarity.copied_share
            )
            if is_copy.any():
                for copy_shingles in (
                    shingles.of(is_copy),
                    build_shingles(
                        batch["text"].filter(is_copy), similarity.copy_words
                    ),
                ):
                    yield find_tile_edges(
                        copy_shingles,
                        copy_shingles.plain_weights(),
                        tile_ids[is_copy],
                        node_ids[is_copy],
                    )

    tiles = tiles.select("node", "bytes", xxhash64("bucket", "block").alias("tile"))
    tiles, metrics = checkpoint_with_metrics(tiles, text_bytes=F.sum("bytes"))
    candidates = texts.join(broadcast_if_small(tiles, metrics["bytes"]), "node").select(
        "tile", *texts.columns
    )
    n_partitions = max(
        get_shuffle_partitions(texts), (metrics["text_bytes"] or 0) // _TASK_BYTES
    )
    return (
        candidates.repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(find_edges, "a long, b long")
    )
