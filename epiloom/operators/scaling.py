"""Shared scalability helpers: size-aware broadcasts, salted joins and reliable checkpoints."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from epiloom.functions.cells import quote_name
from epiloom.sources.scratch import new_scratch_path, ensure_checkpoint_dir

# Session config key for the library's broadcast threshold, in bytes.
BROADCAST_SETTING = "spark.epiloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Maximum number of salted keys per join. Any other key accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the uncompressed in-memory size of the rows."""
    sizes = [lit(16 + 8 * len(df.columns)).cast("bigint")]
    for field in df.schema:
        column = col(quote_name(field.name))
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(coalesce(octet_length(column), lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(coalesce(4 * octet_length(column.cast("string")), lit(0)))
    return coalesce(F.sum(functools.reduce(operator.add, sizes)), lit(0))


def measure(df: DataFrame) -> int:
    return df.agg(total_bytes(df)).first()[0]


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast threshold. Scans ``df`` unless ``size`` is given."""
    size = measure(df) if size is None else size
    return size <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold. Otherwise the join shuffles, and
    adaptive query execution (AQE) handles skewed keys."""
    return broadcast(df) if is_broadcastable(df, size) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup table that may grow with it. ``how`` must be an inner or left join.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled
    and hot keys are salted: their rows are salted by source partition ID, and their lookup
    rows are replicated for every salt. AQE would not split those skewed keys if the next
    step groups by them. The join keys must have the same types on both sides.
    """
    if is_broadcastable(lookup, size):
        return df.join(broadcast(lookup), list(keys), how)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(*keys).isin(_find_hot_key_hashes(df, keys, share=1 / n_salts))
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    # Force a sort-merge join: Spark estimates size from compressed files and might broadcast the oversized lookup.
    salted_lookup = lookup.withColumn("salt", exploded_salts).hint("merge")
    return (
        df.withColumn("salt", salt)
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str], share: float) -> list[int]:
    """Return hashes of keys found in more than ``share`` of the rows. Estimation errors only affect performance."""
    hashes = df.select(xxhash64(*keys).alias("hash"))
    top_keys, n_rows = hashes.agg(
        expr(f"approx_top_k(hash, {_MAX_SALTED_KEYS})"), F.count("*")
    ).first()
    return [key for key, count in top_keys if count > share * n_rows]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet, which uses far less space. Partitioning is not preserved."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect its size (``bytes``) and the named aggregates in the same pass."""
    observation = Observation()
    metrics = [column.alias(name) for name, column in aggregates.items()]
    checkpointed = checkpoint(
        df.observe(observation, total_bytes(df).alias("bytes"), *metrics)
    )
    return checkpointed, observation.get


def checkpoint_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a broadcast hint if it is small enough."""
    checkpointed, metrics = checkpoint_with_metrics(df)
    return broadcast_if_small(checkpointed, metrics["bytes"])


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan of a few files across all cores. Larger scans are returned unchanged.

    The file count is checked because most splits of a file with one row group are empty. The
    shuffle only pays off before expensive per-row work, such as unpivoting.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = scan.select().rdd.getNumPartitions() <= cores
    return (
        scan.repartition(cores)
        if is_small and 2 * len(scan.inputFiles()) <= cores
        else scan
    )


def repartition_text_scan(scan: DataFrame) -> DataFrame:
    """Like ``repartition_small_scan``, for text files. Every split has rows, so one file may already use all cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores)
        if 2 * scan.select().rdd.getNumPartitions() <= cores
        else scan
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_aliases = {key: f"right_{key}" for key in keys}
    # Plain equality is equivalent for non-nullable keys and allows a much faster hash table.
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if left.schema[key].nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
