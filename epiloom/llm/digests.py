"""Streaming digests of texts that are too large to concatenate in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from epiloom.llm import arrays

_SLICE_BYTES = 4 << 20


def concat_sha256_by_group(
    df: DataFrame, keys: Sequence[str], sort_col: str, text_col: str, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` of each group's texts, ordered by ``sort_col`` and joined by ``separator``.

    SHA-256 cannot be parallelised, so each group is streamed through a single task in small batches.
    """
    output_schema = df.select(*keys, lit("").alias("sha256")).schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    separator_bytes = separator.encode()

    def hash_groups(batches: arrays.Batches) -> Iterator[tuple]:
        slices = arrays.split_batches(batches, text_col, _SLICE_BYTES)
        for key, rows in groupby(arrays.batches_to_rows(slices), lambda row: row[:-1]):
            digest = sha256(next(rows)[-1])
            for row in rows:
                digest.update(separator_bytes + row[-1])
            yield *key, digest.hexdigest()

    sorted_df = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, sort_col)
        .select(*keys, col(text_col).cast("binary"))
    )
    return sorted_df.mapInArrow(
        lambda batches: arrays.rows_to_batches(
            hash_groups(batches), arrow_schema, _SLICE_BYTES
        ),
        output_schema,
    )
