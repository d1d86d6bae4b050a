"""Access named tables in a data directory. Each is a Parquet file, Parquet directory or versioned table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from epiloom.errors import SourceError
from epiloom.schema import TABLE_SCHEMAS
from epiloom.session import with_small_tasks
from epiloom.sources.files import Folder
from epiloom.sources.scratch import new_scratch_path
from epiloom.sources.table import Table, is_versioned, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name, whether it is plain Parquet or a versioned table."""
    return read_table(spark, table_path(data_dir, name), layout=TABLE_SCHEMAS.get(name))


def session_for_tables(spark: SparkSession, data_dir: str, *names: str) -> SparkSession:
    """Return a session tuned by ``with_small_tasks`` for the total size of the named tables."""
    return session_for_paths(spark, *(table_path(data_dir, name) for name in names))


def session_for_paths(spark: SparkSession, *paths: str) -> SparkSession:
    """Return a session tuned by ``with_small_tasks`` for the total size of the tables at ``paths``."""
    folders = [Folder(spark, path) for path in paths]
    return with_small_tasks(
        spark, sum(folder.size() for folder in folders if folder.exists())
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = 16 << 30,
    follower: str | None = None,
) -> DataFrame:
    """Stream a table from ``data_dir`` as files are added, in micro-batches of about ``batch_bytes``.

    For a versioned table, the stream covers the currently published data; ``streaming.following`` picks
    up later appends. Such tables require ``follower``, the stream's output directory, where read progress
    is recorded. Raises ``SourceError`` if the table has since been rewritten rather than appended to.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, name)
    if is_versioned(spark, path):
        return reader.parquet(_published_glob(Table(spark, path), follower))
    # File streams require a directory unless the path is a glob, so use one to support single files.
    return reader.parquet(path.removesuffix("t") + "[t]")


def _published_glob(table: Table, follower: str | None) -> str:
    """Record the table's published folders under ``follower`` and return a glob that matches them.

    Raises ``SourceError`` if a previously recorded folder is no longer part of the table.
    """
    if follower is None:
        raise SourceError(
            f"Streaming the versioned table at {table.path} needs the folder of its follower."
        )
    folders = [Folder(table.spark, folder).uri for folder in table.locations()]
    if not folders:
        raise SourceError(f"No table has been written at {table.path}.")
    progress_table = Table(table.spark, f"{follower}/_source")
    last_progress = progress_table.version()
    if not set(last_progress.folders) <= set(folders):
        raise SourceError(
            f"The table at {table.path} was rewritten; follow it into a new folder."
        )
    if len(folders) > len(last_progress.folders):
        progress_table.publish(last_progress, folders, table.version().schema)
    parent = posixpath.commonprefix(folders).rpartition("/")[0]
    return f"{parent}/{{{','.join(folder[len(parent) + 1 :] for folder in folders)}}}"


def create_working_copy(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Shallow-clone a table into a new versioned table that jobs can modify without affecting the source."""
    working_copy = Table(spark, new_scratch_path(spark, name))
    return working_copy.adopt(table_path(data_dir, name), TABLE_SCHEMAS.get(name))
