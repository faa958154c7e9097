"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._system = self._path_type(self.location).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._path_type(f"{self.location}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def make(self, name: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``a=*/b=*``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def data_files(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the path and modification time (ms) of each file visible to Spark."""
        for status in self._system.globStatus(self._path(f"{prefix}[^_.]*")) or []:
            name = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.data_files(f"{name}/")
            else:
                yield name, status.getModificationTime()

    def remove(self, name: str = "") -> None:
        """Recursively delete this directory or a child. Use only on paths this process created."""
        self._system.delete(self._path(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 text file with the same guarantees as ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists.

        This is safe against concurrent writers only if rename refuses to overwrite, as it does
        on HDFS. On a local disk or an object store, both writers could succeed.
        """
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self.location}/{name} was written by someone else."
            )
