"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Storage:
    """Hadoop FileSystem wrapper to list, read and write small files alongside Spark output."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _matches(self, directory: str, pattern: str):
        """Return a sorted JVM array of `FileStatus` objects for the matching paths."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme, as file sources report it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, directory: str, pattern: str, limit: int | None = None) -> list[str]:
        """Return the sorted paths under `directory` that match `pattern`, up to `limit` if set."""
        statuses = islice(self._matches(directory, pattern), limit)
        return sorted(status.getPath().toString() for status in statuses)

    def last_first(self, directory: str, pattern: str) -> Iterator[str]:
        """Yield matching paths in reverse sorted order, fetching them lazily from the JVM."""
        for status in reversed(self._matches(directory, pattern)):
            yield status.getPath().toString()

    def count(self, directory: str, pattern: str) -> int:
        """Count the matching paths under `directory` without fetching them from the JVM."""
        return len(self._matches(directory, pattern))

    def file_facts(self, directory: str, pattern: str) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time (epoch milliseconds) of matching files."""
        return [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in self._matches(directory, pattern)
            if status.isFile()
        ]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename `temp_path` to `path`, overwriting any existing file."""
        fs, source = self._resolve(temp_path)
        target = self._hadoop.Path(path)
        if fs.exists(target):
            # Only FileContext supports rename with overwrite on HDFS and object stores.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(source, target, options)
        elif not fs.rename(source, target):
            raise OSError(f"Could not rename {temp_path} to {path}")
