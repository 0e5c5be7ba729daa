"""Minimal file operations for publishing tables to any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(jvm, "org.apache.commons.io.IOUtils")
        path = self._path_class(str(location))
        self._file_system = path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(path)
        self.uri: str = self._path.toString()

    def contains(self, other: "Folder") -> bool:
        """Return whether `other` is this directory or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._file_system.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._file_system.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_class(self._path, name)
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on scratch directories created by this run."""
        self._file_system.delete(self._path, True)
