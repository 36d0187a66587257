"""File operations that Spark's API lacks. The file system is resolved from the path."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class Storage:
    """Directory listing and small-file I/O on the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def rename(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"cannot rename {source} to {target}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def remove(self, folder: str) -> None:
        """Recursively delete a temporary directory. Use only on directories the caller created in this run."""
        self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a PyArrow file system and path, for Python tasks, which cannot use the Hadoop API."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_in_task(location: str, *chunks: bytes | memoryview) -> None:
    """Write a file atomically from inside a task, so that the task is safe to retry."""
    filesystem, path = task_file_system(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
