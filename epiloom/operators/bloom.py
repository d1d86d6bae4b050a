"""Bloom filters that avoid shuffling a large table when few of its rows match a join.

Spark adds runtime Bloom filters to some joins, but only to drop rows. A merge must keep the unmatched
rows, so it needs the filter as a predicate that can also be negated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.operators.scaling import (
    checkpoint,
    checkpoint_with_metrics,
    is_broadcastable,
    join_lookup,
)

# Session config for the maximum filter size in bytes. The default holds 33 million keys at full accuracy.
BLOOM_SETTING = "spark.epiloom.bloomBytes"
DEFAULT_BLOOM_BYTES = 64 << 20
# Gives a false positive rate of about 0.5%.
_BITS_PER_KEY = 16
_NUM_MASKS = 1 << 13
_MATCHED_COLUMN = "lookup_has_key"


def split_by_key_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], size_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``keys`` are in ``lookup`` and the rest. Null keys never match.

    A small lookup is broadcast. For a larger one, only a Bloom filter is sent to every task: rows that
    pass it go through one exact join, with hot keys salted, and the rest are never shuffled.
    """
    keys, columns = list(keys), list(map(quote_name, df.columns))
    lookup = lookup.select(*keys)
    if is_broadcastable(lookup, size_bytes):
        return tuple(
            df.join(broadcast(lookup), keys, how).select(*columns)
            for how in ("left_semi", "left_anti")
        )
    lookup, metrics = checkpoint_with_metrics(lookup.distinct(), n=count("*"))
    may_match = might_contain(lookup, keys, metrics["n"])
    candidates = checkpoint(df.filter(may_match))
    flagged_lookup = lookup.withColumn(_MATCHED_COLUMN, lit(True))
    joined = checkpoint(
        join_lookup(candidates, flagged_lookup, keys, "left", metrics["bytes"])
    )
    false_positives = joined.filter(col(_MATCHED_COLUMN).isNull()).select(*columns)
    return joined.filter(_MATCHED_COLUMN).select(*columns), df.filter(
        ~may_match
    ).unionByName(false_positives)


def might_contain(lookup: DataFrame, keys: Sequence[str], n_keys: int) -> Column:
    """Build a Bloom filter predicate on ``keys``, which must have the same types as in ``lookup``.

    Each key sets a few bits of one 64-bit word, so a membership test reads one memory location. Tasks OR
    their words together, and only the final filter is collected. Its size is capped by ``BLOOM_SETTING``:
    additional keys raise the false positive rate but never cause false negatives.
    """
    spark = lookup.sparkSession
    max_words = int(spark.conf.get(BLOOM_SETTING, str(DEFAULT_BLOOM_BYTES))) // 8
    n_words = max(min(n_keys * _BITS_PER_KEY // 64, max_words), 1)
    n_bits = int(np.clip(round(0.4 * 64 * n_words / max(n_keys, 1)), 1, 6))
    bit_positions = np.random.default_rng(0).integers(64, size=(_NUM_MASKS, n_bits))
    masks = _as_constant_array(spark, np.bitwise_or.reduce(1 << bit_positions, axis=1))

    key_hash = xxhash64(*keys)
    word_index = (shiftrightunsigned(key_hash, _NUM_MASKS.bit_length()) % n_words).cast(
        "int"
    )
    mask = get(masks, key_hash.bitwiseAND(_NUM_MASKS - 1).cast("int"))
    nonzero_words = (
        lookup.select(word_index.alias("place"), mask.alias("mask"))
        .groupBy("place")
        .agg(bit_or("mask"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return (
        bitwise_not(get(_as_constant_array(spark, words), word_index)).bitwiseAND(mask)
        == 0
    )


def _as_constant_array(spark: SparkSession, words: np.ndarray) -> Column:
    """Wrap an array in a scalar subquery. Unlike a literal, it ships with the tasks without bloating the plan."""
    return spark.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    ).scalar()
