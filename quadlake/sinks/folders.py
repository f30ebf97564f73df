"""Folder operations on any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Never overwrites or deletes entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(f"{path}/")
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        statuses = self._files.globStatus(self._path(self._root, pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._path(self._root, pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new small file."""
        stream = self._files.create(self._path(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        source = self._path(self._root, name)
        target = self._path(self._root, new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())
