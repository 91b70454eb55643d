"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """List, stat, read and create files. Pre-existing files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, since Spark's catalog resolves relative paths against its own directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def count(self, directory: str) -> int:
        """Return the number of entries in a directory."""
        return len(self._system.listStatus(self._path(directory)))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def data_sizes(self, path: str) -> Iterator[int]:
        """Lazily yield the size in bytes of each data file at or below a path."""
        entries = self._system.listStatusIterator(self._path(path))
        while entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isFile():
                yield entry.getLen()
            else:
                yield from self.data_sizes(entry.getPath().toString())

    def read(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 file. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    @contextmanager
    def own_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory, and delete only that directory on exit."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
