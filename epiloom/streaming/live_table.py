"""A streaming table sink with exactly-once writes across restarts."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epiloom.errors import SourceError
from epiloom.session import STATE_STORE_SETTINGS, STATE_STORE_PROVIDER_KEY
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table

BATCH_ID_KEY = "batch_id"
COMPACTION_THRESHOLD = 32


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if none is given.

    State is stored on disk in RocksDB unless the session already configures a state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    default_conf = (
        {} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else STATE_STORE_SETTINGS
    )
    default_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    # A query copies the session config at startup, so the defaults only need to be set until it has started.
    for key, value in default_conf.items():
        spark.conf.set(key, value)
    try:
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in default_conf:
            spark.conf.unset(key)


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table. Spark replays only the last batch after a restart."""
    return table.version().notes.get(BATCH_ID_KEY) == batch_id


def append_batch(table: Table, df: DataFrame, batch_id: int, **notes) -> None:
    """Append the rows idempotently by committing them together with the batch id."""
    if not has_batch(table, batch_id):
        table.append(df, notes={BATCH_ID_KEY: batch_id, **notes})


def compact(
    table: Table,
    after: int = COMPACTION_THRESHOLD,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run tiered compaction, merging the newest folders into one once ``after`` of them share a tier.

    Each batch writes a tier 0 folder, and a merged folder is one tier above its inputs. A million
    batches therefore leave at most about a hundred folders, and each row is rewritten only three times.
    """
    version = table.version()
    while version.folders:
        tiers = (version.notes.get("tiers", []) + [0] * len(version.folders))[
            : len(version.folders)
        ]
        tier, trailing_group = next(itertools.groupby(reversed(tiers)))
        n_folders = len(list(trailing_group))
        if n_folders < max(after, 2):
            return
        merged_folder = table.stage(
            merge_fn(table.read_folders(version.folders[-n_folders:], version.schema))
        )
        notes = {"tiers": [*tiers[:-n_folders], tier + 1]}
        version = table.publish(
            version,
            [*version.folders[:-n_folders], merged_folder],
            version.schema,
            notes,
        )


class LiveTable:
    """A merge-on-read table with one row per key, updated by a stream.

    Each batch appends only the keys it changed, and ``read`` returns the latest row per key.
    The rows are compacted every ``compact_after`` batches to keep reads cheap.
    The streaming checkpoint is stored inside the table, so the two cannot get out of sync.

    By default the latest row is the one from the last batch, which suits aggregation updates. With
    ``order`` columns, rows may arrive out of order and the stream can be stateless.
    Reads return only the latest rows that satisfy the SQL predicate ``shown``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        shown: str = "TRUE",
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.table = Table(spark, path)
        self.keys = list(keys)
        self.order = list(order)
        self.shown = shown
        self.compact_after = compact_after

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume writing the stream to this table."""
        writer = updates.writeStream.outputMode("update").foreachBatch(self.write_batch)
        return start(
            updates.sparkSession, writer, f"{self.table.path}/_checkpoint", interval
        )

    def catch_up(self, updates: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table's current rows."""
        self.follow(updates).awaitTermination()
        if not self.table.exists():
            return create_inline_df(updates.sparkSession, [], updates.schema.toDDL())
        return self.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(BATCH_ID_KEY, lit(batch_id).cast("bigint"))
        if self.order:
            batch_df = self._newest(batch_df)
        elif has_batch(self.table, batch_id):
            # State stores commit only when the batch is evaluated, so a replayed batch must still run.
            batch_df.write.format("noop").mode("append").save()
        append_batch(
            self.table,
            batch_df,
            batch_id,
            live={"keys": self.keys, "order": self.order, "shown": self.shown},
        )
        compact(self.table, self.compact_after, self._newest)

    def read(self) -> DataFrame:
        version = self.table.version()
        df = self.table.read(version)
        return (
            (df if len(version.folders) == 1 else self._newest(df))
            .drop(BATCH_ID_KEY)
            .filter(self.shown)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest = max_by(
            struct(*value_columns), struct(*self.order, BATCH_ID_KEY)
        ).alias("newest")
        return (
            df.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "newest.*")
            .select(*df.columns)
        )


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a live table without running its stream."""
    notes = Table(spark, path).version().notes
    if "live" not in notes:
        raise SourceError(f"No stream has written a live table at {path}.")
    return LiveTable(spark, path, **notes["live"]).read()
