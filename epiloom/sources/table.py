"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the old files first, so a failed load loses the table and a
job cannot overwrite a table it reads from. Here, every write is staged in a new folder and,
once complete, committed as the current version by a small numbered manifest::

    <path>/data/<id>/part-*.parquet
    <path>/_versions/0000000007.json     the folders, schema and notes (metadata) of version 7

Readers use the latest manifest. Old versions are retained: ``unused_folders`` lists what a
retention job can delete, and ``purge`` removes only what the same ``Table`` instance wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epiloom.errors import LoadError, SourceError
from epiloom.functions.cells import quote_name
from epiloom.session import copy_session, rebind_to_session
from epiloom.sources.files import Folder

_DEPENDS_ON_KEY = "awaits"
# Parquet encoding dominates load time. These settings cut per-value overhead without changing the data.
_LOAD_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary#record_id": "false",
    "parquet.column.statistics.enabled#user_id": "false",
    "parquet.column.statistics.enabled#source": "false",
}


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 is the empty state before the first write."""

    number: int
    folders: tuple[str, ...]
    schema: StructType
    notes: dict


class Table:
    """A versioned Parquet table at a path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_versions")
        self._written: list[str] = []

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default.

        If ``replace_atomically`` was interrupted before publishing its last table, the latest
        version resolves to the previously committed data.
        """
        if number is not None:
            return self._numbered(number)
        latest = current = self._numbered(self._newest_number())
        while (
            dependency := current.notes.get(_DEPENDS_ON_KEY)
        ) and not self._has_landed(dependency):
            current = self._numbered(current.number - 1)
        return Version(latest.number, current.folders, current.schema, current.notes)

    def exists(self) -> bool:
        return self._manifests.has(_manifest_name(1))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later writes are not visible."""
        version = version or self.version()
        if not version.folders:
            raise SourceError(f"No table has been written at {self.path}.")
        return self.read_folders(version.folders, version.schema)

    def replace(
        self,
        df: DataFrame,
        *,
        merge_schema: bool = False,
        base: Version | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Atomically overwrite the table with ``df``.

        With ``merge_schema``, existing columns missing from ``df`` are kept and filled with nulls.
        For optimistic concurrency control, pass the version ``df`` was computed from as ``base``:
        the write fails if another writer has committed since.
        """
        base = base or self.version()
        if merge_schema:
            df = _align_columns(base.schema, df)
        return self.publish(base, [self.stage(df)], df.schema, notes)

    def append(self, df: DataFrame, *, notes: dict | None = None) -> Version:
        """Append ``df`` to the table. New columns are added to the schema and are null in existing rows."""
        base = self.version()
        df = _align_columns(base.schema, df)
        return self.publish(base, [*base.folders, self.stage(df)], df.schema, notes)

    def adopt(self, parquet_path: str, layout: str | None = None) -> Table:
        """Initialize as a shallow clone of Parquet data or another table. The source is never copied or modified."""
        if self.exists():
            raise LoadError(f"There is a table at {self.path} already.")
        source = Table(self.spark, Folder(self.spark, parquet_path).uri)
        folders = source.locations() if source.exists() else [source.path]
        self.publish(
            self.version(0),
            folders,
            read_table(self.spark, source.path, layout=layout).schema,
        )
        return self

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder that is invisible to readers until it is published."""
        folder = f"data/{uuid.uuid4().hex}"
        self._written.append(folder)
        try:
            df.write.parquet(self._locate(folder))
        except (PySparkException, Py4JError) as error:
            raise LoadError(
                f"Writing to {self.path} failed; the table is unchanged."
            ) from error
        return folder

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._locate, folders))

    def publish(
        self,
        base: Version,
        folders: Sequence[str],
        schema: StructType,
        notes: dict | None = None,
    ) -> Version:
        """Commit staged folders as the next version after ``base``.

        Notes are inherited from ``base`` unless ``notes`` overrides them or clears them with ``None``.
        """
        notes = {**base.notes, _DEPENDS_ON_KEY: None, **(notes or {})}
        notes = {key: value for key, value in notes.items() if value is not None}
        manifest = {
            "folders": list(folders),
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        try:
            self._manifests.create_text(
                _manifest_name(base.number + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise LoadError(
                f"Another writer changed {self.path} in the meantime."
            ) from error
        except Py4JError as error:
            raise LoadError(
                f"Publishing {self.path} failed; the table is unchanged."
            ) from error
        return Version(base.number + 1, tuple(folders), schema, notes)

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes. Call only when no write is in progress."""
        active_folders = self.version().folders
        folders = [
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        ]
        return [
            self._locate(folder) for folder in folders if folder not in active_folders
        ]

    def purge(self) -> None:
        """Delete only the unused folders written by this instance, including those from failed writes.

        Call only when no write is in progress. Versions that reference them become permanently unreadable.
        """
        active_folders = self.version().folders
        root = Folder(self.spark, self.path)
        for folder in [
            folder for folder in self._written if folder not in active_folders
        ]:
            root.remove(folder)
            self._written.remove(folder)

    def superseded_sources(self) -> list[str]:
        """List adopted folders that are no longer referenced. They are external but still hold the old rows."""
        initial_folders = self._numbered(1).folders if self.exists() else ()
        return [
            folder
            for folder in initial_folders
            if not folder.startswith("data/") and folder not in self.version().folders
        ]

    def locations(self) -> list[str]:
        """Return the full paths of the latest version's folders."""
        return [self._locate(folder) for folder in self.version().folders]

    def _numbered(self, number: int) -> Version:
        if number == 0:
            return Version(0, (), StructType(), {})
        if not self._manifests.has(_manifest_name(number)):
            raise SourceError(f"The table at {self.path} has no version {number}.")
        manifest = json.loads(self._manifests.read_text(_manifest_name(number)))
        schema = StructType.fromJson(manifest["schema"])
        return Version(number, tuple(manifest["folders"]), schema, manifest["notes"])

    def _has_landed(self, dependency: dict) -> bool:
        """Return whether the last table of a multi-table commit was also published."""
        last_table = Table(self.spark, dependency["table"])
        number = dependency["version"]
        return (
            last_table._newest_number() >= number
            and dependency["folder"] in last_table.version(number).folders
        )

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Numbers are contiguous, so a few probes suffice even when a stream has written many versions.
        """
        latest, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder


class StagedVersion(NamedTuple):
    """A table's next version, written but not yet published."""

    table: Table
    base: Version
    folders: Sequence[str]
    schema: StructType
    notes: dict


def replace_atomically(writes: Sequence[tuple[Table, DataFrame]]) -> None:
    """Overwrite multiple tables atomically. No new data is visible until the last table is published."""
    publish_atomically(
        [
            StagedVersion(table, table.version(), [table.stage(df)], df.schema, {})
            for table, df in writes
        ]
    )


def publish_atomically(staged_versions: Sequence[StagedVersion]) -> None:
    """Publish staged versions of multiple tables, using the last one as the commit point for all."""
    *dependents, last = staged_versions
    uri = Folder(last.table.spark, last.table.path).uri
    dependency_note = {
        _DEPENDS_ON_KEY: {
            "table": uri,
            "version": last.base.number + 1,
            "folder": last.folders[-1],
        }
    }
    pending_versions = [
        staged.table.publish(
            staged.base,
            staged.folders,
            staged.schema,
            {**staged.notes, **dependency_note},
        )
        for staged in dependents
    ]
    last.table.publish(last.base, last.folders, last.schema, last.notes)
    # Clear the dependency so each table can be read, moved or deleted independently of the last one.
    for staged, version in zip(dependents, pending_versions):
        staged.table.publish(version, version.folders, version.schema)


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a ``Table``, even one whose first load failed and left no manifest."""
    folder = Folder(spark, path)
    return folder.has("_versions") or folder.has("data")


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    layout: str | None = None,
) -> DataFrame:
    """Read a versioned table, or plain files in any format the session supports.

    For plain files, passing a DDL schema as ``layout`` avoids a schema inference job.
    """
    if is_versioned(spark, path):
        return Table(spark, path).read()
    try:
        return (
            (spark.read.schema(layout) if layout else spark.read)
            .format(file_format)
            .load(path)
        )
    except AnalysisException as error:
        raise SourceError(
            f"Cannot read a table at {path}: {error.getCondition()}"
        ) from error
    except Py4JError as error:
        raise SourceError(f"Cannot read {file_format} at {path}.") from error


def overwrite_table(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Atomically overwrite a table, keeping columns missing from ``df``, and return the stored result.

    Parquet is stored as a versioned ``Table``. Delta is already atomic but requires its connector in
    the session. Other formats are rejected because Spark would delete their old files first.
    """
    if file_format == "parquet":
        table = Table(df.sparkSession, path)
        base = table.version()
        df = rebind_to_session(copy_session(table.spark, _LOAD_SETTINGS), df)
        # Clear the notes: they record operations applied to the old rows, not the new ones.
        return table.read(
            table.replace(
                df, merge_schema=True, base=base, notes=dict.fromkeys(base.notes)
            )
        )
    if file_format != "delta":
        raise ValueError(
            f"A table is written as parquet or delta, not as {file_format}."
        )
    try:
        df.write.save(path, "delta", "overwrite", mergeSchema=True)
    except (PySparkException, Py4JError) as error:
        raise LoadError(
            f"Writing the Delta table at {path} failed; it is unchanged."
        ) from error
    return df.sparkSession.read.load(path, "delta")


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _align_columns(table_schema: StructType, df: DataFrame) -> DataFrame:
    """Align ``df`` to ``table_schema``, filling missing columns with nulls and placing new columns last."""
    df_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in table_schema:
        if field.name not in df_types:
            columns.append(lit(None).cast(field.dataType).alias(field.name))
        elif df_types[field.name].simpleString() == field.dataType.simpleString():
            columns.append(col(quote_name(field.name)))
        else:
            raise LoadError(
                f"Column {field.name} is {field.dataType.simpleString()} in the table"
                f" but {df_types[field.name].simpleString()} in the load."
            )
    return df.select(
        *columns,
        *(quote_name(name) for name in df_types if name not in table_schema.names),
    )
