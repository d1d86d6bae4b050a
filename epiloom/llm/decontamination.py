"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from epiloom.llm import arrays
from epiloom.llm.fm_index import FmIndex
from epiloom.llm.frames import (
    restore,
    save,
    pack_passthrough_columns,
    broadcast_with_code,
    text_or_empty,
    with_struct_fields,
)
from epiloom.llm.spans import replace_spans
from epiloom.llm.words import Words, split_words, sliding_windows
from epiloom.operators.scaling import checkpoint, total_bytes

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_HITS_SCHEMA = f"n_words long, hit_spans {_SPANS_SCHEMA}, items array<string>"
# Symbol for words outside the benchmark vocabulary. Also used as the separator between documents.
_UNKNOWN_SYMBOL = 1


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    contaminated_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
    pass_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
    phrase is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds these columns:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a phrase match;
    - ``hit_spans``, the maximal runs of matched words, as code point and word ranges;
    - ``items``, the sorted ids of the matched items, as strings;
    - ``contaminated``, true if there are hits and they cover at least ``contaminated_percent`` of the words.

    One FM-index is built per ``shard_bytes`` of text and searched for all phrases, so documents are not
    shuffled. Each index is built once and reused across benchmark blocks of about ``block_bytes``. The
    benchmark size is measured first, and at most about ``pass_bytes`` of it is broadcast at a time, using
    three times that much memory. Larger benchmarks need multiple passes.

    Null or empty text in either table has no words, and very long text is searched without splitting. Items
    with a null id produce hits but are not listed, and repeated item ids are listed once. Duplicate documents
    are preserved, empty input returns no rows, and existing columns with the output names are overwritten.
    """
    empty_hits = struct(
        array().cast(_SPANS_SCHEMA).alias("hit_spans"),
        array().cast("array<string>").alias("items"),
    )
    hits_df = with_struct_fields(documents, empty_hits)
    for pass_index, blocks in enumerate(
        _split_into_passes(benchmark, min(block_bytes, pass_bytes), pass_bytes)
    ):
        hits_df = checkpoint(hits_df) if pass_index else hits_df
        hits_df = with_struct_fields(
            hits_df,
            _accumulate_hits(documents, _SearchPass.of(blocks, window), shard_bytes),
        )
    n_hit = aggregate(
        "hit_spans", lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= contaminated_percent * col("n_words")
    )
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the rest, preserving the input columns."""
    retained_df = find_benchmark_overlap(
        pack_passthrough_columns(documents, "text"), benchmark, **options
    ).filter(~col("contaminated"))
    return restore(
        retained_df,
        documents,
        replace_spans(col("text"), col("hit_spans"), lambda span: lit("")),
    )


def _split_into_passes(
    benchmark: DataFrame, block_bytes: int, pass_bytes: int
) -> Iterator[Iterator[pa.Table]]:
    """Hash-partition the benchmark items into blocks and yield the blocks for each pass over the documents."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    items, metrics = save(items, "benchmark", bytes=total_bytes(items))
    block_ids = range(metrics["bytes"] // block_bytes + 1)
    blocks_per_pass = pass_bytes // block_bytes
    block_col = pmod(xxhash64("item_id", "text"), lit(len(block_ids)))
    for start in block_ids[::blocks_per_pass]:
        yield (
            items.filter(block_col == block_id).toArrow()
            for block_id in block_ids[start : start + blocks_per_pass]
        )


class _PhraseBlock(NamedTuple):
    """The distinct phrases of a benchmark block, stored as sliding windows over its encoded items."""

    symbols: np.ndarray
    starts: np.ndarray
    item_offsets: np.ndarray  # per-phrase offsets into ``items``
    items: np.ndarray  # indices into ``item_ids``
    item_ids: pa.Array


class _SearchPass(NamedTuple):
    """Phrase blocks encoded with a shared vocabulary, so that all of them can be searched in one index."""

    vocabulary: pa.Array
    window: int
    blocks: list[_PhraseBlock]

    @classmethod
    def of(cls, tables: Iterable[pa.Table], window: int) -> _SearchPass:
        vocabularies, blocks = [], []
        for table in tables:
            words = split_words(*arrays.unpack_binary_array(table["text"]))
            vocabularies = [
                pa.concat_arrays([*vocabularies, words.vocabulary]).unique()
            ]
            padded_symbols, starts, item_indices = sliding_windows(
                _encode_words(words, vocabularies[0]), words.offsets, window
            )
            ngrams = padded_symbols[starts[:, None] + np.arange(window)]
            _, first_indices, phrase_ids = np.unique(
                ngrams, axis=0, return_index=True, return_inverse=True
            )
            pairs = np.unique(
                np.column_stack([phrase_ids.ravel(), item_indices]), axis=0
            )
            item_offsets = np.searchsorted(
                pairs[:, 0], np.arange(len(first_indices) + 1)
            )
            int32_arrays = (
                column.astype(np.int32)
                for column in (
                    padded_symbols,
                    starts[first_indices],
                    item_offsets,
                    pairs[:, 1],
                )
            )
            blocks.append(
                _PhraseBlock(*int32_arrays, table["item_id"].combine_chunks())
            )
        return cls(vocabularies[0], window, blocks)


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
        + _UNKNOWN_SYMBOL
        + 1
    )[words.codes]


def _accumulate_hits(
    documents: DataFrame, search_pass: _SearchPass, shard_bytes: int
) -> Column:
    """Return a column that merges the hits from this pass with those from earlier passes."""
    broadcast_pass = broadcast_with_code(documents.sparkSession, search_pass)

    @arrow_udf(_HITS_SCHEMA)
    def search_batch(text: pa.Array, hit_spans: pa.Array, items: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "spans": hit_spans, "items": items})
        shards = arrays.split_batches([batch], "text", shard_bytes)
        return pa.concat_arrays(
            [_search_shard(shard, broadcast_pass.value) for shard in shards]
        )

    return search_batch(text_or_empty(), "hit_spans", "items")


def _search_shard(shard: pa.RecordBatch, search_pass: _SearchPass) -> pa.StructArray:
    data, text_offsets = arrays.unpack_binary_array(shard["text"])
    words = split_words(data, text_offsets)
    symbols = np.insert(
        _encode_words(words, search_pass.vocabulary), words.offsets[1:], _UNKNOWN_SYMBOL
    )
    index = FmIndex(symbols, len(search_pass.vocabulary) + _UNKNOWN_SYMBOL + 1)

    previous_spans = shard["spans"].flatten()
    span_docs = _get_parent_indices(shard["spans"])
    span_starts = (
        words.offsets[span_docs] + previous_spans.field("first_word").to_numpy()
    )
    span_ends = span_starts + previous_spans.field("n_words").to_numpy()
    items = shard["items"]
    for block in search_pass.blocks:
        ngrams = block.symbols[block.starts[:, None] + np.arange(search_pass.window)]
        phrase_ids, positions = index.find(ngrams)
        doc_indices = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), positions, "right"
            )
            - 1
        )
        new_spans = (
            positions - doc_indices,
            positions - doc_indices + np.count_nonzero(ngrams[phrase_ids], axis=1),
            doc_indices,
        )
        span_starts, span_ends, span_docs = arrays.merge_spans(
            *map(np.append, (span_starts, span_ends, span_docs), new_spans)
        )
        items = _merge_matched_item_ids(items, block, doc_indices, phrase_ids)

    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    byte_offsets = np.stack(
        [text_offsets[span_docs], words.starts[span_starts], words.ends[span_ends - 1]]
    )
    doc_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = np.stack(
        [
            char_starts - doc_starts,
            char_ends - doc_starts,
            span_starts - words.offsets[span_docs],
            span_ends - span_starts,
        ]
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        list(fields), ["start", "end", "first_word", "n_words"]
    )
    spans = arrays.build_list_array(
        spans, np.searchsorted(span_docs, np.arange(len(shard) + 1))
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans, items], ["n_words", "hit_spans", "items"]
    )


def _merge_matched_item_ids(
    previous_ids: pa.Array,
    block: _PhraseBlock,
    doc_indices: np.ndarray,
    phrase_ids: np.ndarray,
) -> pa.Array:
    """Return the sorted, deduplicated union of each document's previous and newly matched item ids."""
    doc_indices, phrase_ids = np.unique(np.stack([doc_indices, phrase_ids]), axis=1)
    counts = np.diff(block.item_offsets)[phrase_ids]
    matched_ids = block.item_ids.take(
        block.items[arrays.concat_ranges(block.item_offsets[phrase_ids], counts)]
    )
    pairs = pa.table(
        {
            "document": np.append(
                np.repeat(doc_indices, counts), _get_parent_indices(previous_ids)
            ),
            "id": pa.concat_arrays(
                [
                    matched_ids.cast(pa.string()),
                    previous_ids.flatten().cast(pa.string()),
                ]
            ),
        }
    )
    pairs = (
        pairs.drop_null().group_by(pairs.column_names, use_threads=False).aggregate([])
    )
    pairs = pairs.sort_by([("document", "ascending"), ("id", "ascending")])
    offsets = np.searchsorted(
        pairs["document"].to_numpy(), np.arange(len(previous_ids) + 1)
    )
    return arrays.build_list_array(pairs["id"].combine_chunks(), offsets)


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    return arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(pc.list_value_length(list_array).to_numpy())
    )
