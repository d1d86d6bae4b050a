"""Helpers for conversation tables with one row per turn: ``conv_id``, ``turn`` number, ``role`` and ``text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from epiloom.llm.frames import save, text_or_empty
from epiloom.operators.scaling import checkpoint_with_metrics, join_lookup

# Maximum number of turns from one conversation that a task processes at a time.
SEGMENT_TURNS = 1024


def normalise_turns(turns: DataFrame) -> DataFrame:
    """Select only the four turn columns, replacing a null role or text with an empty string."""
    numeric_cols = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    return turns.select(
        *numeric_cols, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )


def conversation_join_key() -> Column:
    """Wrap ``conv_id`` in a struct for use as a null-safe join key."""
    return struct("conv_id").alias("key")


def assign_turn_positions(
    df: DataFrame, sort_cols: Sequence[str], segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add each row's zero-based ``position`` in its conversation, ordered by ``sort_cols`` with nulls first.

    Returns the rows of conversations that fit in one segment, and the rows of longer conversations with
    their ``n_turns`` (``None`` if there are none). Long conversations are sorted and numbered across many
    tasks, even under extreme skew where one conversation of identical rows makes up most of the table.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn.")
    position = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_cols))
        .cast("long")
        - 1
    )
    turn_counts = (
        df.groupBy("conv_id")
        .agg(count("*").alias("n_turns"))
        .filter(col("n_turns") > segment_turns)
    )
    if turn_counts.isEmpty():
        return df.withColumn("position", position), None

    turn_counts, metrics = checkpoint_with_metrics(
        turn_counts.select(conversation_join_key(), "n_turns")
    )
    keyed_df = df.select(
        "*", conversation_join_key(), spark_partition_id().alias("part")
    )
    short_df, long_df = (
        join_lookup(keyed_df, turn_counts, ["key"], how, metrics["bytes"])
        for how in ("left_anti", "inner")
    )
    index_cols = {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed_df, _ = save(
        long_df.orderBy("conv_id", *sort_cols, "part").withColumns(index_cols),
        "long-conversations",
    )
    partition_stats = indexed_df.groupBy("key", "part").agg(
        count("*").alias("n"), F.max("place").alias("last_place")
    )
    last_position = F.sum("n").over(Window.partitionBy("key").orderBy("part")) - 1
    offsets = partition_stats.select(
        "key", "part", (last_position - col("last_place")).alias("shift")
    )
    long_df = indexed_df.join(offsets, ["key", "part"]).selectExpr(
        *df.columns, "place + shift AS position", "n_turns"
    )
    return short_df.select(*df.columns, position.alias("position")), long_df
