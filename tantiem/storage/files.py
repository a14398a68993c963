"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(directory, pattern)
        return matches[-1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        """Read a UTF-8 text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid4().hex}.tmp")
        final_path = self._path(path)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{path} was created by another job in the meantime")

    def remove_at_exit(self, path: str) -> None:
        """Register a directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))

    def remove_early(self, path: str) -> None:
        """Delete a directory registered with :meth:`remove_at_exit` now. Ignore any other path."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self._system.delete(self._path(path), True)

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return self._system.globStatus(self._path(f"{directory}/{pattern}")) or []


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as reported by Spark."""
    path = unquote(uri)
    return HadoopFileSystem(spark, path).size(path)
