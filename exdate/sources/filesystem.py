"""Lightweight metadata operations on any Hadoop filesystem configured for the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every executor."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def require(self) -> None:
        """Raise if the folder is missing, so a mistyped path is not treated as empty input."""
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self._path.toString()}")

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer created {name} in {self.uri()}")

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a Hadoop glob ``pattern`` to a regex that matches the same file names."""
    glob_class = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
    return rf"(?s)\A(?:{glob_class.compile(pattern).pattern()})\z"
