"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the absolute path including its scheme, as reported by Spark's file sources."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toString().rstrip("/")
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last name from ``matching``, or None, without fetching the other names."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []
