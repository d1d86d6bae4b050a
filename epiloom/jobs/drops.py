"""Batch-load incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epiloom.operators.feeds import FeedFiles
from epiloom.sources.table import Table, replace_atomically


def load_drops(lines_df: DataFrame, facts_table: Table, rejects_table: Table) -> None:
    """Write the distinct facts of all drops, and set what could not be read aside."""
    feed_files = FeedFiles(lines_df)
    replace_atomically(
        [(facts_table, feed_files.facts()), (rejects_table, feed_files.rejects())]
    )
