"""Direct file I/O on shared storage from within Spark tasks."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillmark.files import Folder

# The Parquet table that lists an output folder's files. Spark commits it, so it only lists files
# from committed task attempts, and it is complete only if the whole job succeeded.
MANIFEST = "manifest"


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` for use in tasks. Raise ``FileExistsError`` if it already has a manifest."""
    folder = Folder(spark, str(path))
    if folder.holds(MANIFEST):
        raise FileExistsError(f"{folder.path} already holds an output")
    return folder.path


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def make_attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to the current task attempt and ``file_index``."""
    context = TaskContext.get()
    return f"part-{context.partitionId():07}-{file_index:05}-{context.taskAttemptId()}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then rename the file to ``name`` on success."""
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    temp_path = posixpath.join(fs_path, f".{name}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(fs_path, name))
