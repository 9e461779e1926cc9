"""Lightweight metadata operations on any file system that Spark can access.

PySpark has no public API for these, so this is the only module that calls into the JVM directly.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for a source with no size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files from plan statistics, without reading data."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def names(self) -> list[str]:
        """List the names of the directory's entries, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return [path.rsplit("/", 1)[-1] for path in self._as_texts(paths)]

    def empty_files(self) -> list[tuple[str, int]]:
        """Return the name and modification time (epoch milliseconds) of each zero-byte file."""
        statuses = self._files.listStatus(self._path)
        candidates = (
            statuses[index]
            for index, description in enumerate(self._as_texts(statuses))
            if not re.search(r"; length=[1-9]", description)
        )
        return [
            (status.getPath().getName(), status.getModificationTime())
            for status in candidates
            if status.isFile() and status.getLen() == 0
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _as_texts(self, java_array) -> list[str]:
        """Convert a Java array to strings in bulk; per-element Py4J calls are slow on large listings."""
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []


class TemporaryFolder(Folder):
    """A uniquely named directory, created on construction and deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
