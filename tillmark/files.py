"""Small-file utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Rename overwrites existing files on a local file system, so lock around the check and rename.
_RENAME_LOCK = Lock()


class Folder:
    """A directory on a file system shared by all nodes. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(self._as_path(path)).toString()

    def _child(self, name: str):
        return self._as_path(self.path, name)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._as_path(self.path)).hasNext()

    def partition_values(self, column: str) -> Iterator[str]:
        """Yield partition values from subdirectories named ``<column>=<value>``."""
        for status in self._fs.listStatus(self._as_path(self.path)):
            name, _, value = status.getPath().getName().partition("=")
            if name == column:
                yield value

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target exists. Paths may be absolute."""
        self._fs.mkdirs(self._child(target).getParent())
        if self.holds(target) or not self._fs.rename(
            self._child(source), self._child(target)
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
                raise FileExistsError(f"{self.path}/{name} already exists")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory under ``parent`` and delete only that one on exit."""
    parent_dir = Folder(spark, parent)
    temp_dir = parent_dir._child(f"tillmark-{uuid4().hex}")
    parent_dir._fs.mkdirs(temp_dir)
    try:
        yield temp_dir.toString()
    finally:
        # If the JVM has exited, leave the directory behind rather than mask the original error.
        with suppress(Py4JError, ConnectionError):
            parent_dir._fs.delete(temp_dir, True)
