"""Lightweight file operations on any Hadoop-compatible file system.

Used only for listings, headers and small manifests. Table data is read and written by Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on one of the session's Hadoop file systems. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        # Looking up the fully qualified class name takes one Py4J call instead of one per package.
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(path)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def resolved(self) -> Folder:
        """Resolve the directory through any mount table to its backing file system, creating it if missing."""
        if not self.exists():
            self._fs.mkdirs(self._path)
        return Folder(self._spark, self._fs.resolvePath(self._path).toString())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_start(self, name: str, n_bytes: int) -> bytes:
        """Read a file's first ``n_bytes``, decompressing based on its extension. ``name`` may be a full path."""
        path = self._child(name)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        codec = codec_factory.getCodec(path)
        stream = self._fs.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.uri}/{name}")
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def can_concat(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concat(self, names: Sequence[str], path: str) -> None:
        """Concatenate files created by this run, in order, into a new file at ``path``. Inputs may be deleted."""
        non_empty_parts = [
            part
            for part in map(self._child, names)
            if self._fs.getFileStatus(part).getLen()
        ]
        source_paths = self._spark.sparkContext._gateway.new_array(
            self._path_class, len(non_empty_parts)
        )
        for i, part in enumerate(non_empty_parts):
            source_paths[i] = part
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._path_class(path)
        self._fs.create(temp_path, False).close()
        if non_empty_parts:
            self._fs.concat(temp_path, source_paths)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory created by this run. Does nothing if it is missing."""
        if not self._fs.delete(self._child(name), True) and self.has(name):
            raise OSError(f"Cannot remove {self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(self._path, name)
