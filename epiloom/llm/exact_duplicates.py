"""Exact deduplication of texts by inserting their full bytes into Patricia tries.

Each scan task first deduplicates its own rows (a map-side combine), so a text is shuffled once per task
regardless of how often it occurs. Texts are then partitioned by length and content hash. The receiving task
inserts each text into a trie whose terminal node stores the smallest id and a count. Duplicate ids are
emitted immediately, so no task buffers a group's members. A trie that exceeds its memory limit spills whole
subtrees to shared storage, and another pass repartitions them across as many tasks as needed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from epiloom.functions.cells import quote_name
from epiloom.llm import arrays
from epiloom.llm.frames import save, get_shuffle_partitions, text_or_empty
from epiloom.llm.radix_trie import NODE_BYTES, OwnerTrie
from epiloom.operators.scaling import checkpoint_with_metrics, join_lookup, union_all

TRIE_BYTES = 128 << 20
_SLICE_BYTES = 4 << 20
# Matches any run of ASCII whitespace except a single space, which is already normalised.
_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def find_exact_duplicates(
    documents: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    Exactly one row per group is kept: the one with the smallest id, with repeated rows and tied ids resolved
    arbitrarily. Null text is treated as empty, and a null id is kept only if its group has no non-null id.
    Other columns are ignored, and empty input returns no rows.

    Each task's trie is limited to about ``trie_bytes``, or a single text if that is larger. With enough shuffle
    partitions for the distinct texts to fit, nothing is spilled and the table is read and shuffled once.
    """
    digests_df = _compute_text_digests(documents, trie_bytes)
    lookup_df, lookup_bytes = _build_duplicate_lookup(digests_df)
    canonical_df = digests_df.where(col("copies").isNotNull()).withColumns(
        {"keep_id": col("doc_id"), "kept": lit(True)}
    )
    duplicates_df = digests_df.where(col("copies").isNull()).select(
        "doc_id", "digest", lit(False).alias("kept")
    )
    return canonical_df.unionByName(
        join_lookup(duplicates_df, lookup_df, ["digest"], size=lookup_bytes)
    ).select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    lookup_df, lookup_bytes = _build_duplicate_lookup(
        _compute_text_digests(documents, trie_bytes)
    )
    row_struct = struct(*map(quote_name, documents.columns)).alias("row")
    hashed_df = documents.select(
        row_struct, "doc_id", unhex(sha2(_normalised_text(), 256)).alias("digest")
    )
    joined_df = join_lookup(hashed_df, lookup_df, ["digest"], "left", lookup_bytes)
    has_duplicates = col("copies").isNotNull()
    canonical_df = joined_df.where(
        has_duplicates & col("doc_id").eqNullSafe(col("keep_id"))
    ).dropDuplicates(["digest"])
    return joined_df.where(~has_duplicates).unionByName(canonical_df).select("row.*")


def _normalised_text() -> Column:
    return regexp_replace(text_or_empty(), _ODD_SPACE, " ").cast("binary")


def _compute_text_digests(documents: DataFrame, trie_bytes: int) -> DataFrame:
    """Return each row's ``doc_id`` and text ``digest``. Each group's canonical row also has the group size in ``copies``."""
    text = col("text")
    null_digest = lit(None).cast("binary")
    pending_df = documents.select(
        col("doc_id").cast("long"), lit(1).cast("long"), _normalised_text(), null_digest
    )
    pending_df = pending_df.toDF("doc_id", "copies", "text", "digest")
    output_schema = pending_df.schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def combine_map_side(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
            yield from arrays.rows_to_batches(
                _deduplicate_with_trie([batch], sys.maxsize, is_final=False),
                arrow_schema,
                _SLICE_BYTES,
            )

    def deduplicate_partition(batches: arrays.Batches) -> arrays.Batches:
        slices = arrays.split_batches(batches, "text", _SLICE_BYTES)
        return arrays.rows_to_batches(
            _deduplicate_with_trie(slices, trie_bytes, is_final=True),
            arrow_schema,
            _SLICE_BYTES,
        )

    # Sorting makes duplicates adjacent and ensures that a retried task sends the same rows to the same partitions.
    pending_df = pending_df.sortWithinPartitions(xxhash64(text), "doc_id").mapInArrow(
        combine_map_side, output_schema
    )
    n_partitions = get_shuffle_partitions(documents)
    pass_results = []
    while n_partitions:
        partition_keys = (
            octet_length(text),
            xxhash64(lit(len(pass_results)), text),
            when(text.isNull(), col("doc_id")),
        )
        pass_df = pending_df.repartition(n_partitions, *partition_keys).mapInArrow(
            deduplicate_partition, output_schema
        )
        pass_df, spill_metrics = save(
            pass_df,
            "text-owners",
            n=count(text),
            size=F.sum(octet_length(text) + NODE_BYTES),
        )
        pass_results.append(pass_df.where(col("digest").isNotNull()).drop("text"))
        pending_df = pass_df.where(text.isNotNull())
        n_partitions = min(
            spill_metrics["n"], 2 * (spill_metrics["size"] or 0) // trie_bytes + 1
        )
    return union_all(pass_results)


def _deduplicate_with_trie(
    batches: arrays.Batches, trie_bytes: int, is_final: bool
) -> Iterator[tuple]:
    """Yield one row per input row. Resolved rows carry a digest, while pending rows keep their text for a later pass."""
    trie = OwnerTrie()
    for row in arrays.batches_to_rows(batches):
        doc_id, copies, text, _ = row
        duplicate_ids = None if text is None else trie.insert(text, doc_id, copies)
        if duplicate_ids is None:
            yield row
        elif duplicate_ids:
            yield duplicate_ids[0], None, None, sha256(text).digest()
        while trie.n_bytes > trie_bytes and len(trie) > 1:
            yield from (
                (node.owner, node.copies, text, None) for text, node in trie.spill()
            )
    for text, node in trie:
        yield node.owner, node.copies, *(
            (None, sha256(text).digest()) if is_final else (text, None)
        )


def _build_duplicate_lookup(digests_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a lookup table with the canonical row of each duplicated text, and its size in bytes."""
    lookup_df = digests_df.where(col("copies") > 1).withColumnRenamed(
        "doc_id", "keep_id"
    )
    lookup_df, metrics = checkpoint_with_metrics(lookup_df)
    return lookup_df, metrics["bytes"]
