"""Tests that tokenization, sequence packing and token matrices are lossless and need little padding."""

from __future__ import annotations

import functools
import itertools
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiloom.llm import packing_plan
from epiloom.llm.packing import assemble_sequences, pack_pieces
from epiloom.llm.token_matrices import (
    best_fit_decreasing,
    read_shard,
    write_token_matrices,
)
from epiloom.llm.tokens import Tokenization, tokenize
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text

SHORT_TOKENIZATION = Tokenization(sequence_length=64)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    random_rows = [
        (doc_id, random_text(rng, rng.randint(1, 60))) for doc_id in range(150)
    ]
    edge_case_text = (
        "It's İ ΣΑΣ e\u0301 \u0301x a\u00a0b\u2003c\x1cd <|endoftext|> don'T 12,5\r\n"
    )
    return [
        *random_rows,
        *EDGE_CASE_ROWS,
        (905, "a " * 63),
        (906, "a " * 64),
        (907, edge_case_text),
        (908, random_text(rng, 5000)),
    ]


def expected_chunks(rows, config):
    tokenizer = Tokenizer.from_str(config.definition())
    chunk_size = config.sequence_length
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, ids[start : start + chunk_size]


@pytest.mark.parametrize(
    "tokenization",
    [SHORT_TOKENIZATION, Tokenization("byte_bpe_50k.json", 50256, 100)],
    ids=["by word", "by text"],
)
def test_token_ids_match_reference_tokenizer(spark, rows, tokenization):
    chunks = tokenize(documents(spark, rows, length="x"), tokenization).collect()
    assert all(4 * chunk.length == len(chunk.ids) for chunk in chunks)
    assert normalize_rows(
        (*chunk[:3], np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    ) == normalize_rows(expected_chunks(rows, tokenization))


def test_packed_sequences_are_contiguous_and_nearly_full(spark, rows):
    packed_df = pack_pieces(
        tokenize(documents(spark, rows), SHORT_TOKENIZATION).selectExpr(
            "*", "1 AS row", "2 AS offset"
        ),
        64,
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert normalize_rows(
        (*c[:3], np.frombuffer(c.ids, "<u4").tolist()) for c in chunks
    ) == normalize_rows(expected_chunks(rows, SHORT_TOKENIZATION))
    assert {chunk.row for chunk in chunks} == {1}
    sequences = {
        sequence.sequence_id: sequence
        for sequence in assemble_sequences(packed_df).collect()
    }
    for sequence_id, group in itertools.groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        group = list(group)
        assert [chunk.offset for chunk in group] == [
            0,
            *itertools.accumulate(chunk.length for chunk in group),
        ][:-1]
        assert (
            sequences[sequence_id].ids == b"".join(chunk.ids for chunk in group)
            and len(sequences[sequence_id].ids) <= 4 * 64
        )
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 64 * 1.01 + 1


def test_handles_empty_input_and_rejects_invalid_paths_and_lengths(spark, tmp_path):
    assert pack_pieces(tokenize(documents(spark, []))).count() == 0
    assert (
        write_token_matrices(documents(spark, []), str(tmp_path / "none")).count() == 0
    )
    with pytest.raises(ValueError, match="Arrow cannot write"):
        write_token_matrices(documents(spark, []), "s3a://made-up-bucket/matrices")
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(0,), (None,), (9,), (8,)], "length int"), 8)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_covers_length_histogram_exactly(counts):
    plan = packing_plan.plan_patterns(np.array([0, *counts]))
    assert all(0 < sum(pattern) <= len(counts) for pattern in plan)
    assert Counter(size for pattern in plan.elements() for size in pattern) == +Counter(
        dict(enumerate(counts, 1))
    )


@pytest.mark.parametrize(
    "scale, capacity",
    [(1, 100), (10, 1003)],
    ids=["full patterns", "no pattern is full"],
)
def test_lp_plan_uses_fewer_sequences_than_best_fit(scale, capacity):
    """Use Johnson's worst-case example, where best-fit decreasing needs 11/9 of the optimal sequence count."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[scale * np.array([51, 27, 26, 23])] = 6000, 6000, 6000, 12_000
    assert packing_plan.best_fit(counts, Counter()).total() == 11_000
    assert packing_plan.plan_patterns(counts).total() <= 9100


def test_lp_covers_realistic_lengths_with_small_rounding_residual(small_dir):
    texts = (
        pq.read_table(f"{small_dir}/../sf0.1/documents.parquet")["text"]
        .fill_null("")
        .to_pylist()
    )
    encodings = Tokenizer.from_str(Tokenization().definition()).encode_batch_fast(
        texts, add_special_tokens=False
    )
    n_full, remainders = np.divmod(list(map(len, encodings)), 2048)
    counts = np.bincount(np.append(remainders + 1, [2048] * n_full.sum()))
    for scale, max_residual_ratio in ((1, 0.1), (10_000, 0.001)):
        amounts, bound = packing_plan.solve_configuration_lp(scale * counts)
        covered = sum(
            amount * np.bincount(pattern, minlength=2049)
            for pattern, amount in amounts.items()
        )
        assert (
            covered == pytest.approx(scale * counts)
            and bound <= sum(amounts.values()) <= 1.0002 * bound
        )
        assert (
            packing_plan.solve_and_round_lp(scale * counts)[1].sum()
            < max_residual_ratio * scale * counts.sum()
        )


def test_small_plans_are_within_one_sequence_of_optimal():
    @functools.cache
    def min_bins(lengths: tuple[int, ...], free_space: int) -> int:
        def count_bins_starting_with(index: int) -> int:
            rest = lengths[:index] + lengths[index + 1 :]
            needs_new_bin = lengths[index] > free_space
            return needs_new_bin + min_bins(
                rest, (20 if needs_new_bin else free_space) - lengths[index]
            )

        return min(map(count_bins_starting_with, range(len(lengths))), default=0)

    rng, gap_counts = Random(0), Counter()
    for _ in range(200):
        lengths = tuple(sorted(rng.choices(range(2, 15), k=9)))
        counts = np.bincount(lengths, minlength=21)
        assert (
            packing_plan.solve_configuration_lp(counts).bound
            <= min_bins(lengths, 0) + 1e-9
        )
        gap_counts[
            packing_plan.plan_patterns(counts).total() - min_bins(lengths, 0)
        ] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 190


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_spaces if space >= length]
        space = (
            free_spaces.pop(free_spaces.index(min(candidates))) if candidates else 32
        )
        free_spaces.append(space - length)
    rows, _ = best_fit_decreasing(np.array(lengths, np.int64), 32)
    assert sorted(32 - np.bincount(rows, lengths).astype(int)) == sorted(free_spaces)


def test_token_matrices_round_trip_all_documents(spark, rows, tmp_path):
    path = str(tmp_path / "matrices")
    index = write_token_matrices(
        documents(spark, rows, shard=1), path, SHORT_TOKENIZATION, shard_tokens=2000
    ).collect()
    shards = {name: read_shard(path, name) for name in {chunk.shard for chunk in index}}
    actual = []
    for chunk in index:
        shard = shards[chunk.shard]
        chunk_slice = (chunk.row, slice(chunk.offset, chunk.offset + chunk.length))
        assert shard.position_ids[chunk_slice].tolist() == list(range(chunk.length))
        assert zlib.crc32(shard.ids[chunk_slice].astype("<u4")) == chunk.ids_crc32
        actual.append((*chunk[:3], shard.ids[chunk_slice].tolist()))
    assert normalize_rows(actual) == normalize_rows(
        expected_chunks(rows, SHORT_TOKENIZATION)
    )
    for name, shard in shards.items():
        assert shard.ids.dtype == np.uint16 and shard.row_lengths.sum() == sum(
            c.length for c in index if c.shard == name
        )
        assert shard.cu_seqlens.tolist() == [
            *np.flatnonzero(shard.position_ids == 0),
            shard.ids.size,
        ]
