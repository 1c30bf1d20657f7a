"""Direct binary file I/O from Spark tasks, on any file system supported by PyArrow."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from scoreloom.runtime import hadoop_path

READ_AHEAD_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed, check that it is empty, and return its fully qualified URI for use in tasks."""
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    if len(file_system.listStatus(location)):
        raise FileExistsError(f"The output folder {folder} is not empty")
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default file system scheme and working directory."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


@contextmanager
def open_atomic(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, and a retry writes to the same destination.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=READ_AHEAD_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_file_buffer(uri: str) -> pa.Buffer:
    """Return a file's contents as a buffer. Local files are memory-mapped, so only accessed pages are read."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return file.read_buffer()


class FileReader:
    """A random-access file reader with a read-ahead buffer, so that nearby byte ranges share one request."""

    def __init__(self, uri: str, read_ahead: int = READ_AHEAD_BYTES) -> None:
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)
        self._read_ahead = read_ahead
        self._start, self._held = 0, b""
        self.size = self._file.size()

    def __enter__(self) -> "FileReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or fewer at the end of the file."""
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if offset < self._start or offset + length > self._start + len(self._held):
            self._start, self._held = offset, self._file.read_at(
                max(length, self._read_ahead), offset
            )
        return self._held[offset - self._start : offset - self._start + length]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
