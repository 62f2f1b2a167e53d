"""Small-file I/O and directory listings on any Hadoop-compatible file system. This module never deletes files."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URL, such as `/data/screen` or `hdfs:///screen`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def modified(self, name: str) -> int:
        return self._system.getFileStatus(self._at(name)).getModificationTime()

    def names_in(self, name: str = "") -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file; fail if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fail if the destination already exists."""
        if self.has(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {new_name}")
