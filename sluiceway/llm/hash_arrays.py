"""Read-only lookup tables on shared storage: sorted arrays of 64-bit hashes that tasks memory-map.

Each file contains the key count, the keys in ascending order, an optional 64-bit value per key, and a directory of
bucket offsets indexed by hash prefix. Hashes are uniformly distributed, so a lookup reads one directory entry and a few
adjacent keys. Mapped pages live in the OS page cache and are shared by all workers on a machine.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from sluiceway.llm.arrays import lengths_to_offsets
from sluiceway.storage import Storage, write_in_task

# Key count, value count and number of hash prefix bits used by the bucket directory.
_HEADER_FORMAT = "<QQQ"
_UINT64_MAX = np.iinfo(np.uint64).max

# Maximum number of files a task keeps memory-mapped at once.
MAX_OPEN_FILES = 1000


def write_hash_array(
    location: str, keys: np.ndarray, values: np.ndarray | None = None
) -> None:
    """Write ``keys`` and their optional ``values`` to a file. Keys must be unsigned and sorted in ascending order."""
    prefix_bits = max(len(keys).bit_length() - 3, 1)
    directory = lengths_to_offsets(
        np.bincount(
            (keys >> 64 - prefix_bits).view(np.int64), minlength=1 << prefix_bits
        )
    ).astype("<u4")
    # Append a maximum-value sentinel so that every search terminates.
    keys = np.append(keys, np.uint64(_UINT64_MAX))
    values = (
        np.empty(0, "<i8") if values is None else np.append(values.astype("<i8"), 0)
    )
    write_in_task(
        location,
        struct.pack(_HEADER_FORMAT, len(keys), len(values), prefix_bits),
        keys.data,
        values.data,
        directory.data,
    )


class HashArray:
    """A memory-mapped hash array file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n_keys, n_values, self._bits = struct.unpack_from(_HEADER_FORMAT, buffer)
        header_size = struct.calcsize(_HEADER_FORMAT)
        self.keys = np.frombuffer(buffer, "<u8", n_keys, header_size)
        self.values = np.frombuffer(buffer, "<i8", n_values, header_size + 8 * n_keys)
        self._directory = np.frombuffer(
            buffer, "<u4", offset=header_size + 8 * (n_keys + n_values)
        )

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of the first key greater than or equal to each query key (lower bound)."""
        positions = self._directory.take(
            (query_keys >> 64 - self._bits).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(
            self.keys.take(positions + 7, mode="clip") < query_keys
        )
        while len(pending):
            positions[pending] += 8
            pending = pending[
                self.keys.take(positions[pending] + 7, mode="clip")
                < query_keys[pending]
            ]
        for step in (4, 2, 1):
            positions += step * (
                self.keys.take(positions + (step - 1), mode="clip") < query_keys
            )
        return positions


class HashArrayStore:
    """Lazily memory-maps the hash array files in the ``tables`` subfolders of a folder.

    Files on a mounted file system are mapped in place. Otherwise, Spark distributes a copy to each executor. Open
    files are kept in a fixed-size LRU cache.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        storage = Storage(spark, folder)
        scheme, _, path = storage.qualified(folder).partition(":")
        self._mounted_at = path if scheme == "file" else None
        self._open: dict[str, HashArray] = {}
        if not self._mounted_at:
            for table in set(tables).intersection(storage.names(folder)):
                spark.sparkContext.addFile(f"{folder}/{table}", recursive=True)

    def __getitem__(self, name: str) -> HashArray:
        root = self._mounted_at or SparkFiles.getRootDirectory()
        self._open[name] = self._open.pop(name, None) or HashArray(f"{root}/{name}")
        if len(self._open) > MAX_OPEN_FILES:
            del self._open[next(iter(self._open))]
        return self._open[name]
