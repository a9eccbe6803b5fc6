"""File utilities for any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_file_size(spark: SparkSession, url: str) -> int:
    """Return a file's size in bytes, given its URL as returned by ``DataFrame.inputFiles``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(url))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system (HDFS, an object store or a mounted disk)."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.location}/{name}"

    def url(self, name: str) -> str:
        """Return the fully qualified URL of an entry, which does not depend on the reader's working directory."""
        return self._fs.makeQualified(self._hadoop_path(self._root, name)).toString()

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(self.path(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application ends."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._hadoop_path(self._root, name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return self.path(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.create_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._hadoop_path(temp_dir), True)
