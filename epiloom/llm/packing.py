"""Sequence packing: bin-pack document pieces into as few sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.llm import arrays
from epiloom.llm.frames import (
    save,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from epiloom.llm.packing_plan import Pattern, plan_patterns
from epiloom.operators.scaling import checkpoint


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, as returned by ``tokenize``.

    Sequences are numbered from 0 and filled contiguously. Only the length histogram is collected to the
    driver. It yields a plan with one slot per piece, and pieces are matched to slots by their rank within
    their length. Other columns are shuffled too, so drop ``ids`` first if you only need the assignments.

    Pieces of equal length are assigned in no guaranteed order. Duplicate rows each get their own slot,
    empty input gives empty output, and existing ``sequence_id`` and ``offset`` columns are overwritten.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``sequence_length``.
    """
    row_id_col, salt_col, rank_col = (
        unique_column_name(pieces, name) for name in ("row", "part", "before")
    )
    indexed, _ = save(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    lookup_slot = _build_slot_lookup(
        pieces.sparkSession,
        plan_patterns(_compute_length_histogram(indexed, sequence_length)),
    )

    # Salt the ranking window to avoid skew, since most pieces may have the same length.
    salted = indexed.withColumn(
        salt_col, pmod(xxhash64(row_id_col), lit(get_shuffle_partitions(pieces)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    start_ranks = checkpoint(
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, preceding_count.alias(rank_col))
    )
    rank = (
        col(rank_col)
        + row_number().over(Window.partitionBy("length", salt_col).orderBy(row_id_col))
        - 1
    )
    ranked = salted.join(
        start_ranks.hint("shuffle_hash"), ["length", salt_col]
    ).withColumn(rank_col, rank)
    packed = with_struct_fields(
        ranked, lookup_slot(col("length").cast("long"), col(rank_col))
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(*map(quote_name, passthrough_cols), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with binary ``ids`` and per-segment ``doc_ids`` and ``lengths``."""
    segments = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            aggregate(
                "segments", lit(b""), lambda acc, segment: concat(acc, segment["ids"])
            ).alias("ids"),
            col("segments.doc_id").alias("doc_ids"),
            col("segments.length").alias("lengths"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length_or_zero).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}.")
    return counts


def _build_slot_lookup(
    spark: SparkSession, plan: Counter[Pattern]
) -> Callable[[Column, Column], Column]:
    """Build a UDF that maps a piece's length and rank within that length to its sequence id and offset."""
    runs, first_sequence_id = [], 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        runs += [
            (size, first_sequence_id, offset, n_sequences)
            for size, offset in zip(pattern, accumulate((0, *pattern)))
        ]
        first_sequence_id += n_sequences
    broadcast_runs = spark.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        sizes, first_sequence_ids, offsets, run_lengths = broadcast_runs.value
        first_slots = arrays.lengths_to_offsets(run_lengths)
        slot = first_slots[np.searchsorted(sizes, length.to_numpy())] + rank.to_numpy()
        run_index = np.searchsorted(first_slots, slot, "right") - 1
        sequence_id = first_sequence_ids[run_index] + slot - first_slots[run_index]
        return pa.StructArray.from_arrays(
            [sequence_id, offsets[run_index]], ["sequence_id", "offset"]
        )

    return lookup_slot
