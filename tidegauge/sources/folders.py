"""File operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        path_class: JavaClass = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        return path_class(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def same_as(self, other: Location) -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        return qualified_path.equals(
            other._file_system.makeQualified(other._hadoop_path)
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return [match.getPath().toString() for match in matches or []]

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file if it does not exist. Creation is atomic, so it can serve as a completion marker."""
        self._file_system.createNewFile(self._hadoop_path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller named and created in this run."""
        self._file_system.delete(self._hadoop_path, True)
