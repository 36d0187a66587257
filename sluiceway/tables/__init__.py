"""Destination tables backed by plain Parquet, with idempotent writes that are safe to retry after a failure."""

from sluiceway.tables.folder import Table, TableNotWritten
from sluiceway.tables.keyed import (
    AppendOnceTable,
    CurrentTable,
    HistoryTable,
    KeyedTable,
    open_table,
)
from sluiceway.tables.names import publish, view_name
from sluiceway.tables.snapshot import EmptyExtract, SnapshotHistoryTable, SnapshotTable
from sluiceway.tables.split import SplitTable

__all__ = [
    "AppendOnceTable",
    "CurrentTable",
    "EmptyExtract",
    "HistoryTable",
    "KeyedTable",
    "SnapshotHistoryTable",
    "SnapshotTable",
    "SplitTable",
    "Table",
    "TableNotWritten",
    "open_table",
    "publish",
    "view_name",
]
