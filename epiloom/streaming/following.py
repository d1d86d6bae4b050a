"""Continuous streaming from a table in a data directory, stored as either plain files or a versioned table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiloom.sources.catalog import quote_literal
from epiloom.sources.dataset import stream_table, table_path
from epiloom.sources.table import Table, is_versioned

logger = logging.getLogger(__name__)

# Starts a streaming query on the DataFrame. Without an interval, the query processes the available data and stops.
QueryStarter = Callable[[DataFrame, str | None], StreamingQuery]


def follow_named(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: QueryStarter,
    output: str,
    interval: str,
    stop: Event | None = None,
) -> None:
    """Stream the table's new rows to the query that writes to ``output``, every ``interval``, until ``stop`` is set.

    For plain files, Spark lists the directory on each trigger. In a versioned table that would also pick up
    failed and in-progress writes, so the manifest is polled instead. Whenever it lists new folders, the query
    resumes from its checkpoint and reads only the published ones, so each row is processed exactly once.

    Waits for a versioned table whose first write is in progress, and raises ``SourceError`` if the table is
    rewritten rather than appended to. Query failures are propagated; call this function again to resume.
    """
    stop = stop or Event()
    table = Table(spark, table_path(data_dir, name))
    if not is_versioned(spark, table.path):
        _await_termination(start(stream_table(spark, data_dir, name), interval), stop)
        return
    poll_interval = spark.sql(f"SELECT INTERVAL {quote_literal(interval)}").first()[0]
    processed_folders = ()
    while not stop.is_set():
        version = table.version()
        if version.folders != processed_folders:
            logger.info("Following %s up to version %d", table.path, version.number)
            _await_termination(
                start(stream_table(spark, data_dir, name, follower=output), None), stop
            )
            processed_folders = version.folders
        stop.wait(poll_interval.total_seconds())


def _await_termination(query: StreamingQuery, stop: Event) -> None:
    try:
        while not stop.is_set() and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
