"""Ranking, top-N and running aggregates that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    last,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from epiloom.operators.scaling import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    join_null_safe,
)

# Groups larger than HOT_KEY_ROWS are split into chunks of at most roughly _CHUNK_ROWS rows.
HOT_KEY_ROWS = 50_000
_CHUNK_ROWS = 2_000_000


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small DataFrame, such as a chart's country axis, and add a zero-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by)) - 1
    return df.withColumn("position", position).orderBy("position")


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, nulls last, with their position. Each task keeps only ``n`` rows."""
    sort_columns = [asc_nulls_last(name) for name in order_by]
    return with_position(df.orderBy(*sort_columns).limit(n), *sort_columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("position", rank)
        .filter(col("position") <= n)
        .withColumn("position", col("position") - 1)
    )


def with_running_count_and_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_condition: Column,
    value: Column,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a running count and the next non-null value per group. ``order_by`` must have no ties.

    ``running`` is the cumulative count of rows matching ``count_condition``, and ``following``
    is the next non-null ``value`` after the row. Groups larger than ``hot_rows`` are range
    partitioned into chunks, processed in parallel and combined using one summary row per chunk.
    """
    window_input = df.withColumns(
        {"walk_step": count_condition.cast("int"), "walk_item": value}
    )
    hot_key_counts = df.groupBy(*keys).count().filter(col("count") > hot_rows)
    hot_keys, metrics = checkpoint_with_metrics(hot_key_counts, rows=F.sum("count"))
    if not metrics["rows"]:
        return _apply_group_windows(window_input, keys, order_by).drop(
            "walk_step", "walk_item"
        )

    hot_keys = broadcast_if_small(hot_keys, metrics["bytes"])
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(2 * parallelism, metrics["rows"] // _CHUNK_ROWS)
    # Range boundaries are sampled, so checkpoint to give both consumers below the same chunks.
    chunks = checkpoint(
        join_null_safe(window_input, hot_keys, keys, "left_semi")
        .repartitionByRange(n_chunks, *keys, *order_by)
        .withColumn("chunk", spark_partition_id())
    )
    first_value = min_by(
        "walk_item", when(col("walk_item").isNotNull(), struct(*order_by))
    )
    chunk_summaries = chunks.groupBy(*keys, "chunk").agg(
        F.sum("walk_step").alias("walk_step"), first_value.alias("walk_item")
    )
    chunk_boundaries = _apply_group_windows(chunk_summaries, keys, ["chunk"]).select(
        *keys,
        "chunk",
        (col("running") - col("walk_step")).alias("before_chunk"),
        col("following").alias("after_chunk"),
    )
    skewed_result = (
        join_null_safe(
            _apply_group_windows(chunks, [*keys, "chunk"], order_by),
            chunk_boundaries,
            [*keys, "chunk"],
        )
        .withColumn("running", col("running") + col("before_chunk"))
        .withColumn("following", coalesce("following", "after_chunk"))
    )
    unskewed_result = _apply_group_windows(
        join_null_safe(window_input, hot_keys, keys, "left_anti"), keys, order_by
    )
    return unskewed_result.unionByName(
        skewed_result.select(*unskewed_result.columns)
    ).drop("walk_step", "walk_item")


def _apply_group_windows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes an unbounded-following frame for every row, so use an
    # unbounded-preceding frame over the reversed sort order instead.
    following_window = group_window.orderBy(*map(desc, order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return df.withColumns(
        {
            "running": F.sum("walk_step").over(running_window),
            "following": last("walk_item", ignorenulls=True).over(following_window),
        }
    )
