"""File utilities built on the Hadoop FileSystem API, so they work with any storage configured for the cluster."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named scratch directory and delete it on exit. Nothing else is ever deleted."""
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


class Location:
    """A file or directory on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._path = _resolve_path(spark, path)
        self._spark = spark
        self.path = path

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def each_name(self) -> Iterator[str]:
        """Yield the names of this directory's direct children, using a paginated listing where supported."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, if any."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        sorted_matches = self._fs.globStatus(
            _resolve_path(self._spark, f"{escaped_path}/{pattern}")[1]
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def data_file_count(self) -> int:
        """Count the files under a Spark output directory, excluding its ``_SUCCESS`` marker."""
        has_success_marker = self._fs.exists(self._path.suffix("/_SUCCESS"))
        return (
            self._fs.getContentSummary(self._path).getFileCount() - has_success_marker
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)
