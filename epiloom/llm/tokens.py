"""Tokenize documents and split them into chunks that fit the sequence length."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from epiloom.llm import arrays
from epiloom.llm.arrays import Batches
from epiloom.llm.frames import select_id_and_text, broadcast_with_code

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 4 << 20
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class Tokenization:
    """Tokenization settings: the ``tokenizers`` file, the EOS token ID and the sequence length.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    path: str = "word_bpe_49k.json"
    end_id: int = 0
    sequence_length: int = 2048

    def definition(self) -> str:
        with open(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), self.path),
            encoding="utf-8",
        ) as file:
            return file.read()

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition()).get_vocab().values()
        )


def tokenize(documents: DataFrame, config: Tokenization = Tokenization()) -> DataFrame:
    """Tokenize documents and return one row per chunk, without a shuffle.

    The EOS token is appended to each document. Documents that exceed the sequence length are split
    into full chunks and a remainder, so no tokens are dropped. ``piece`` is the zero-based chunk
    index, ``start`` is the chunk's token offset in the document, and ``ids`` contains ``length``
    little-endian 32-bit token IDs.

    A null or empty text produces only the EOS token. Every row is treated as a document, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    return select_id_and_text(documents).mapInArrow(
        make_batch_tokenizer(documents.sparkSession, config), PIECE_SCHEMA
    )


def make_batch_tokenizer(
    spark: SparkSession, config: Tokenization
) -> Callable[[Batches], Batches]:
    """Return a function that maps batches of document IDs and texts to batches of token chunks."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_with_code(spark, Encoder(config.definition()))
    seq_len = config.sequence_length
    end_id = config.end_id

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            n_chunks = -(-np.diff(offsets) // seq_len)
            doc_indices = arrays.offsets_to_parent_indices(
                arrays.lengths_to_offsets(n_chunks)
            )
            chunk_indices = arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * seq_len, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * seq_len,
                    "length": np.diff(chunk_offsets),
                    "ids": arrays.build_binary_array(ids, chunk_offsets),
                }
            )

    return tokenize_batches


class Encoder:
    """Text encoder that caches token IDs per word when the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._space_id: int | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._load()
        if self._space_id is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.string()).dictionary_encode()
        data, offsets = arrays.unpack_binary_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        word_offsets = arrays.lengths_to_offsets(
            pc.list_value_length(word_lists).to_numpy()
        )
        return data.view(ID_TYPE), offsets[word_offsets] // ID_TYPE.itemsize

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's one  of\tthe 12\r\nlines,\x0b(of\x0cé) . "
        if np.array_equal(
            self._ids(probe),
            np.concatenate([self._ids(word) for word in probe.split()]),
        ):
            # Register the space as a token so it can delimit words that are encoded in a single call.
            self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
            self._space_id = self._tokenizer.token_to_id(" ")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.chunked_array(
            [], pa.string()
        ), pa.chunked_array([], pa.binary())

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes, encoding only the cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        positions = pc.index_in(self._words, value_set=unique_words)
        cached_ids = self._word_ids.filter(positions.is_valid())
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(unique_words)), hits, assume_unique=True)
        new_words = unique_words.take(misses)
        new_ids = [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        if new_ids:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._word_ids = pa.chunked_array(
                [*self._word_ids.chunks, pa.concat_arrays(new_ids)]
            )
        all_ids = pa.chunked_array(
            [*cached_ids.chunks, *new_ids], pa.binary()
        ).combine_chunks()
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._ids(" ".join(words.to_numpy(zero_copy_only=False)) + " ")
        is_space = ids == self._space_id
        return arrays.build_binary_array(
            ids[~is_space],
            np.append(0, np.flatnonzero(is_space) - np.arange(len(words))),
        )
