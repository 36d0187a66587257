"""Connectors and a fetch function that replay landed data without calling the source API.

They also serve as reference implementations for custom connectors and fetch functions.
"""

from __future__ import annotations

import json
import math
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sluiceway.operators.changes import keep_last
from sluiceway.session import new_work_folder
from sluiceway.sources.connector import Connector, Offset, TableInfo
from sluiceway.sources.pages import IS_GOOD_PAGE, parse_pages
from sluiceway.sources.paging import Fetch, Page
from sluiceway.storage import task_file_system

_MIN_SLICES = 4
_BATCH_ROWS = 16_384
_INDEX_ROW_GROUP_BYTES = 4 * 2**20
_CACHED_ROW_GROUPS = 8


class FileSlice(NamedTuple):
    """An input split of a Parquet file, covering one of ``parts`` equal row ranges in every row group."""

    file: str
    part: int = 0
    parts: int = 1


class ParquetFolder:
    """Reader for a Parquet file or directory. Uses PyArrow rather than Spark so that it can run inside a task."""

    def __init__(self, location: str):
        self.system, self.path = task_file_system(location)

    def files(self) -> list[fs.FileInfo]:
        if (root_info := self.system.get_file_info(self.path)).is_file:
            return [root_info]
        entries = self.system.get_file_info(fs.FileSelector(self.path, recursive=True))
        visible_entries = (
            info
            for info in entries
            if not re.search("/[_.]", info.path.removeprefix(self.path))
        )
        return sorted(
            (info for info in visible_entries if info.is_file),
            key=lambda info: info.path,
        )

    def slices(self) -> list[FileSlice]:
        """Plan slices from the file listing alone: one per file, or more for parallelism if there are few files."""
        files = self.files()
        num_parts = math.ceil(_MIN_SLICES / max(len(files), 1))
        return [
            FileSlice(info.path, part, num_parts)
            for info in files
            for part in range(num_parts)
        ]

    def ranges(self, path: str, column: str) -> Iterator[tuple[int, Any, Any]]:
        """Yield ``(index, min, max)`` of a column for each row group. The bounds are None without statistics."""
        footer = pq.read_metadata(path, filesystem=self.system)
        for index in range(footer.num_row_groups):
            statistics = (
                footer.row_group(index)
                .column(footer.schema.names.index(column))
                .statistics
            )
            has_min_max = statistics is not None and statistics.has_min_max
            yield (
                (index, statistics.min, statistics.max)
                if has_min_max
                else (index, None, None)
            )

    def groups(
        self, path: str, column: str, predicate: Callable[[Any, Any], bool]
    ) -> list[int]:
        """Prune row groups, returning the indices of those whose min/max satisfy ``predicate`` or are unknown."""
        return [
            index
            for index, low, high in self.ranges(path, column)
            if low is None or predicate(low, high)
        ]

    def read(
        self,
        share: FileSlice,
        groups: Sequence[int] | None = None,
        columns: Sequence[str] | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Read a file slice, cast to Spark-compatible types. Defaults to all row groups and columns."""
        with pq.ParquetFile(
            share.file, filesystem=self.system, coerce_int96_timestamp_unit="us"
        ) as file:
            for index in range(file.num_row_groups) if groups is None else groups:
                row_group = file.read_row_group(index, columns, use_threads=False)
                size = math.ceil(len(row_group) / share.parts)
                schema = pa.schema(
                    field.with_type(_normalize_arrow_type(field.type))
                    for field in row_group.schema
                )
                yield from row_group[share.part * size : (share.part + 1) * size].cast(
                    schema
                ).to_batches(_BATCH_ROWS)

    def earliest(
        self, column: str, after: datetime, until: datetime
    ) -> datetime | None:
        """Return the column's minimum timestamp in the range ``(after, until]``, or None if no rows match."""
        schema = pa.schema({column: pa.timestamp("us", "UTC")})
        dataset = ds.dataset(
            [info.path for info in self.files()], schema, filesystem=self.system
        )
        batches = dataset.to_batches(
            filter=(ds.field(column) > after) & (ds.field(column) <= until)
        )
        return min(
            (pc.min(batch[column]).as_py() for batch in batches if len(batch)),
            default=None,
        )


class FeedConnector(Connector):
    """Exposes a landed feed's upserts as tables of raw JSON payloads.

    Options: ``location``; ``tables``, a JSON object mapping table names to DDL schemas; and
    ``where``, a JSON object mapping field names to the exact string values a record must match.
    """

    def tables(self) -> list[str]:
        return list(json.loads(self.options["tables"]))

    def describe(self, table: str) -> TableInfo:
        return TableInfo(payload_schema=json.loads(self.options["tables"])[table])

    def schema(self, table: str) -> str:
        return "record_id bigint, payload string"

    def slices(
        self, table: str, start: Offset | None = None, end: Offset | None = None
    ) -> list[FileSlice]:
        return ParquetFolder(self.options["location"]).slices()

    def read(self, table: str, part: FileSlice) -> Iterator[pa.RecordBatch]:
        folder = ParquetFolder(self.options["location"])
        filters = json.loads(self.options.get("where", "{}"))
        row_groups = folder.groups(
            part.file, "table_name", lambda low, high: low <= table <= high
        )
        for batch in folder.read(
            part, row_groups, ["record_id", "table_name", "is_delete", "payload"]
        ):
            upserts = batch.filter(
                pc.and_not(pc.equal(batch["table_name"], table), batch["is_delete"])
            )
            for name, value in filters.items():
                # Prefilter to reduce parsing: a payload can only match if it contains the literal value or an escape.
                has_literal, has_escape = (
                    pc.match_substring(upserts["payload"], text)
                    for text in (value, "\\")
                )
                upserts = upserts.filter(pc.or_(has_literal, has_escape))
                matches = [
                    _has_value(payload, name, value)
                    for payload in upserts["payload"].to_pylist()
                ]
                upserts = upserts.filter(pa.array(matches, pa.bool_()))
            yield upserts.select(["record_id", "payload"])


class ArrivalConnector(Connector):
    """Exposes one landing table as a stream, using arrival time as the offset.

    Options: ``location``; ``offers``, the table name; ``columns``, its DDL schema; ``arrival``, the arrival time
    column; and ``until``, an inclusive ISO timestamp upper bound, usually the start of the run. ``batch_seconds``
    limits each micro-batch to that many seconds after its earliest arrival. CDC tables also take comma-separated
    ``keys``, a ``cursor`` and, if they contain tombstones, a ``delete_flag`` column. Set ``deletes_apart`` to serve
    tombstones as a separate stream.
    """

    def tables(self) -> list[str]:
        return [self.options["offers"]]

    def schema(self, table: str) -> str:
        return self.options["columns"]

    def describe(self, table: str) -> TableInfo:
        keys = [key for key in self.options.get("keys", "").split(",") if key]
        mode = "cdc_with_deletes" if "delete_flag" in self.options else None
        delete_flag = (
            None if "deletes_apart" in self.options else self.options.get("delete_flag")
        )
        return TableInfo(
            keys, self.options.get("cursor"), mode, delete_flag=delete_flag
        )

    def latest_offset(self, table: str, start: Offset) -> Offset:
        end = _to_utc(datetime.fromisoformat(self.options["until"]))
        earliest = ParquetFolder(self.options["location"]).earliest(
            self.options["arrival"], _parse_arrival_offset(start), end
        )
        if earliest is None:
            return start
        if batch_seconds := self.options.get("batch_seconds"):
            end = min(end, earliest + timedelta(seconds=float(batch_seconds)))
        return {"arrival": end.isoformat()}

    def slices(
        self, table: str, start: Offset | None = None, end: Offset | None = None
    ) -> list[tuple]:
        until = _parse_arrival_offset(end) if end else _to_utc(datetime.max)
        return [
            (file_slice, _parse_arrival_offset(start), until)
            for file_slice in ParquetFolder(self.options["location"]).slices()
        ]

    def read(self, table: str, part: tuple) -> Iterator[pa.RecordBatch]:
        (file_slice, after, until), folder = part, ParquetFolder(
            self.options["location"]
        )
        row_groups = folder.groups(
            file_slice.file,
            self.options["arrival"],
            lambda low, high: _to_utc(high) > after and _to_utc(low) <= until,
        )
        for batch in folder.read(file_slice, row_groups):
            arrival_times = batch[self.options["arrival"]]
            mask = pc.and_(
                pc.greater(arrival_times, after), pc.less_equal(arrival_times, until)
            )
            if "deletes_apart" in self.options:
                is_delete = batch[self.options["delete_flag"]]
                mask = pc.and_(
                    mask, pc.equal(is_delete, self.options.get("deletes") == "true")
                )
            yield batch.filter(mask)


class LandedFiles(DataSource):
    """A plain Spark data source (not a connector) that streams a landing table's files by modification time.

    Options: ``location``, and ``columns``, the schema as JSON with any metadata from :mod:`sluiceway.sources.plain`.
    """

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.options["columns"]))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LandedFilesStreamReader(self.options["location"], schema.names)


class _LandedFilesStreamReader(DataSourceStreamReader):
    def __init__(self, location: str, columns: list[str]):
        self._location = location
        self._columns = columns

    def initialOffset(self) -> Offset:
        return {"modified": -1}

    def latestOffset(self) -> Offset:
        return {
            "modified": max(
                (info.mtime_ns for info in ParquetFolder(self._location).files()),
                default=-1,
            )
        }

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        files = ParquetFolder(self._location).files()
        return [
            InputPartition(info.path)
            for info in files
            if start["modified"] < info.mtime_ns <= end["modified"]
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from ParquetFolder(self._location).read(
                FileSlice(partition.value), columns=self._columns
            )


def make_replay_fetch(pages: DataFrame) -> Fetch:
    """Build a fetch function that replays landed pages (IDs but no bodies) and raises ``LookupError`` on a miss.

    Spark first writes an index of the valid pages, sorted by request. Each task caches only a few of the
    index's row groups, so its requests should be sorted by ``request_id``.
    """
    columns = ["request_id", "page_token", "page_id", "next_token"]
    valid_df = parse_pages(pages).filter(IS_GOOD_PAGE).select(*columns)
    index_df = keep_last(valid_df, columns[:2], ["page_id"]).orderBy(
        "request_id", "page_id"
    )
    location = new_work_folder(pages.sparkSession, "page-index")
    index_df.write.option("parquet.block.size", _INDEX_ROW_GROUP_BYTES).parquet(
        location
    )
    return _PageIndex(location)


class _PageIndex:
    def __init__(self, location: str):
        self._location = location
        self._ranges = None
        self._pages_in = None

    def __call__(self, request: dict[str, Any], token: str | None) -> Page:
        if self._ranges is None:
            folder = ParquetFolder(self._location)
            self._ranges = deque(
                ((info.path, index), low, high)
                for info in folder.files()
                for index, low, high in folder.ranges(info.path, "request_id")
                if low is not None
            )
            self._pages_in = lru_cache(_CACHED_ROW_GROUPS)(self._load)
        request_id = request["request_id"]
        # Start the search at the row group of the previous hit, which nearly always matches again.
        for num_skipped, (row_group, low, high) in enumerate(self._ranges):
            if low <= request_id <= high and (
                page := self._pages_in(row_group).get((request_id, token))
            ):
                self._ranges.rotate(-num_skipped)
                return page
        raise LookupError(
            f"request {request_id} has no good page for the token {token!r}"
        )

    def _load(self, row_group: tuple[str, int]) -> dict[tuple[int, str | None], Page]:
        batches = ParquetFolder(self._location).read(
            FileSlice(row_group[0]), row_group[1:]
        )
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return {
            (request_id, token): Page(None, next_token, page_id)
            for request_id, token, page_id, next_token in rows
        }


def _parse_arrival_offset(offset: Offset | None) -> datetime:
    return (
        datetime.fromisoformat(offset["arrival"]) if offset else _to_utc(datetime.min)
    )


def _has_value(payload: str, name: str, value: str) -> bool:
    try:
        return json.loads(payload)[name] == value
    except (TypeError, ValueError, KeyError, RecursionError):
        return False


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def _normalize_arrow_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us", "UTC")
    return pa.string() if pa.types.is_large_string(kind) else kind
