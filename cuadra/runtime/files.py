"""Helpers for small files and directories on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete recursively. Use only on uniquely named directories created by this run."""
        self._system.delete(self._path, True)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching names in sorted order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last name in :meth:`matches` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(self._path.toString())
