"""Select, fetch and save the binary content associated with source rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from sluiceway.operators.changes import keep_last
from sluiceway.sources.exports import IS_GOOD_FILE
from sluiceway.storage import write_in_task


def select_best_downloads(files: DataFrame, prefer: Sequence[str] = ()) -> DataFrame:
    """Return the successful download with the highest ``prefer`` values per ``parent_path``; the latest wins ties."""
    valid_df = files.filter(IS_GOOD_FILE).select(
        "parent_path", "file_id", "file_name", "content"
    )
    return keep_last(valid_df, ["parent_path"], [*prefer, "file_id"])


def fetch_content(
    df: DataFrame, location_column: str, fetch: Callable[[str], bytes | None]
) -> DataFrame:
    """Add ``content`` by calling ``fetch`` on the executors for each ``location_column`` value; null on failure."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Yield one row at a time so that a task holds only one download in memory.
            for index, location in enumerate(batch.column(location_column).to_pylist()):
                content = None if location is None else _try_fetch(fetch, location)
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    return df.mapInArrow(
        fetch_partition, StructType([*df.schema, StructField("content", BinaryType())])
    )


def save_files(df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to its relative ``file_path`` under a shared folder, on the executors.

    Returns the rows with ``content`` replaced by a ``saved`` flag, which is false if the content is null or the path
    could escape the folder. A write error fails the task. Files are written atomically to deterministic paths, so
    task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            saved = []
            for path, content in zip(
                batch.column("file_path").to_pylist(), batch.column("content")
            ):
                saved.append(content.is_valid and _is_safe_path(path))
                if saved[-1]:
                    write_in_task(f"{folder}/{path}", content.as_py())
            yield batch.drop_columns("content").append_column(
                "saved", pa.array(saved, pa.bool_())
            )

    return df.mapInArrow(
        write_partition,
        StructType([*df.drop("content").schema, StructField("saved", BooleanType())]),
    )


def _is_safe_path(path: str | None) -> bool:
    return path is not None and all(segment.strip(".") for segment in path.split("/"))


def _try_fetch(fetch: Callable[[str], bytes | None], location: str) -> bytes | None:
    try:
        return fetch(location)
    except Exception as error:
        logging.getLogger(__name__).warning("skipping %s: %s", location, error)
        return None
