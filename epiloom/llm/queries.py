"""Named queries that expose the corpus operators as ``(spark, data_dir) -> DataFrame`` functions.

Each query reads full tables from ``<data_dir>/<table>.parquet`` and returns digests instead of raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from epiloom.llm.decontamination import find_benchmark_overlap
from epiloom.llm.exact_duplicates import find_exact_duplicates
from epiloom.llm.frames import repartition_if_small
from epiloom.llm.main_text import extract_main_text
from epiloom.llm.near_duplicates import cluster_near_duplicates
from epiloom.llm.packing import pack_pieces
from epiloom.llm.personal_data import BASE_PII_KINDS, PII_KINDS, find_personal_data
from epiloom.llm.quality import assess_quality
from epiloom.llm.repeated_strings import remove_repeated_strings
from epiloom.llm.secret_scan import scan_secrets
from epiloom.llm.token_matrices import write_token_matrices
from epiloom.llm.tokens import Tokenization, tokenize
from epiloom.sources.dataset import read_named
from epiloom.sources.scratch import new_scratch_path


def read_documents(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a document table, repartitioning it across all cores if it is too small to be split."""
    return repartition_if_small(read_named(spark, data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_named(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates, identified by its smallest id."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_strings(read_named(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate key or password with its classification. A document's source is used as its path."""
    return scan_secrets(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return tokenize_and_pack(read_documents(spark, data_dir))


def tokenize_and_pack(
    documents: DataFrame, tokenizer_config: Tokenization = Tokenization()
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = (
        tokenize(documents, tokenizer_config)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, tokenizer_config.sequence_length)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matched items."""
    overlap_df = find_benchmark_overlap(
        read_documents(spark, data_dir), read_named(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strict PII match counts by kind, a digest of those matches, and all redacted spans."""
    spans = col("pii_spans")
    base_spans = F.filter(spans, lambda span: span["base"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def token_matrix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token matrices to the shared scratch directory and return each piece's location."""
    return write_token_matrices(
        read_documents(spark, data_dir), new_scratch_path(spark, "token-matrices")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_documents(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its number of removed boilerplate lines, and whether it is kept."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed_df = assess_quality(read_documents(spark, data_dir))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "n_words_left"
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then by start."""
    by_kind = concat(*(_filter_spans_by_kind(spans, kind) for kind in PII_KINDS))
    entries = transform(
        by_kind, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
