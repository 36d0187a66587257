"""Expose user-supplied connectors as Spark data sources for batch and streaming reads.

A connector only defines how a read is split into slices (input partitions) and how to fetch one. Each slice is
read in full on an executor, and replaying a stream's offset range ``(start, end]`` produces the same slices.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    InputPartition,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sluiceway.operators.conform import conform
from sluiceway.session import configure

Offset = dict[str, Any]

_RESUME_FROM = "resume_from"


class TableInfo(NamedTuple):
    """Table metadata reported by a source.

    :param mode: ``snapshot``, ``append``, ``cdc`` or ``cdc_with_deletes``; defaults to ``cdc`` if a cursor is set,
        otherwise ``snapshot``. Tombstones are read from the same table with the ``deletes`` option set to ``true``.
    :param payload_schema: the DDL schema used to parse a table that is read as raw JSON in a ``payload`` column.
    :param delete_flag: the column that marks tombstones, if they arrive in the same feed as the upserts.
    """

    keys: Sequence[str] = ()
    cursor: str | None = None
    mode: str | None = None
    payload_schema: str | None = None
    delete_flag: str | None = None


class Source(Protocol):
    """Interface for a source that tables can be ingested from."""

    spark: SparkSession

    def describe(self, table: str, **options: str) -> TableInfo:
        """Return a table's keys, cursor and mode."""

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""

    def stream(
        self, table: str, resume_from: Offset | None = None, **options: str
    ) -> DataFrame:
        """Stream a table's changes; ``resume_from`` is the checkpointed offset of the consuming query."""


class Connector(ABC):
    """Base class for connectors that expose named tables. Instances are built from read options and must be picklable."""

    def __init__(self, options: Mapping[str, str]):
        self.options = {name.lower(): value for name, value in options.items()}

    @abstractmethod
    def tables(self) -> Sequence[str]:
        """Return the names of the available tables."""

    @abstractmethod
    def schema(self, table: str) -> StructType | str:
        """Return the schema of the rows that :meth:`read` produces for a table."""

    @abstractmethod
    def slices(
        self, table: str, start: Offset | None = None, end: Offset | None = None
    ) -> Sequence[Any]:
        """Return picklable specs for independent partitions of the full table or a stream's ``(start, end]`` range."""

    @abstractmethod
    def read(self, table: str, partition: Any) -> Iterable[pa.RecordBatch | tuple]:
        """Read all rows of one partition, preferably as Arrow batches."""

    def describe(self, table: str) -> TableInfo:
        """Return a table's keys, cursor and mode."""
        return TableInfo()

    def latest_offset(self, table: str, start: Offset) -> Offset:
        """Return the next batch's end offset, or ``start`` if there is no new data. The initial offset is ``{}``."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")

    def narrow(self, table: str, filters: Sequence[Filter]) -> None:
        """Receive a batch query's pushed-down filters to fetch less data. Spark still applies them after the scan."""


class Connection:
    """Registers a connector class with a session as the data source ``name``.

    Read ``options`` are merged with the connection's options and passed to the connector with lowercase keys.
    Tables with a payload schema are returned as typed columns, along with each record's ``_bad_fields``.
    """

    def __init__(
        self, spark: SparkSession, name: str, connector: type[Connector], **options: str
    ):
        self.spark = configure(spark)
        self.name = name
        self.connector = connector
        self.options = options
        spark.dataSource.register(_make_data_source(name, connector))

    def describe(self, table: str, **options: str) -> TableInfo:
        """Return the source's metadata for a table. Raises ``ValueError`` if the table is unknown."""
        connector = self.connector(self.options | options)
        return connector.describe(_require_table(connector, table))

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return self._load(self.spark.read, table, options)

    def stream(
        self, table: str, resume_from: Offset | None = None, **options: str
    ) -> DataFrame:
        """Read a table as a streaming DataFrame.

        Spark resumes a query from its checkpoint but does not pass that offset to the source. A connector that limits
        its batch size needs it as ``resume_from``; see :func:`sluiceway.streaming.runner.read_checkpoint_offsets`.
        """
        return self._load(
            self.spark.readStream,
            table,
            options | {_RESUME_FROM: json.dumps(resume_from or {})},
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        table: str,
        options: dict[str, str],
    ) -> DataFrame:
        schema = self.describe(table, **options).payload_schema
        df = (
            reader.format(self.name)
            .options(**self.options | options, table=table)
            .load()
        )
        return (
            conform(df, "payload", schema, keep=df.drop("payload").columns)
            if schema
            else df
        )


class _SliceReader:
    def __init__(self, connector: Connector, table: str):
        self.connector = connector
        self.table = table

    def read(
        self, partition: InputPartition | None
    ) -> Iterator[pa.RecordBatch | tuple]:
        if partition is not None:
            yield from self.connector.read(self.table, partition.value)


class _BatchReader(_SliceReader, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self.connector.narrow(self.table, filters)
        return filters

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(spec) for spec in self.connector.slices(self.table)]


class _StreamReader(_SliceReader, DataSourceStreamReader):
    def __init__(self, connector: Connector, table: str, position: Offset):
        super().__init__(connector, table)
        self.position = position

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        return self.connector.latest_offset(self.table, self.position)

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        self.position = end
        return (
            []
            if start == end
            else [
                InputPartition(spec)
                for spec in self.connector.slices(self.table, start, end)
            ]
        )


def _require_table(connector: Connector, table: str | None) -> str:
    if table not in (tables := connector.tables()):
        raise ValueError(
            f"{type(connector).__name__} has no table {table!r}; it has {sorted(tables)}"
        )
    return table


def _make_data_source(
    source_name: str, connector_class: type[Connector]
) -> type[DataSource]:
    class ConnectorSource(DataSource):
        def __init__(self, options: dict[str, str]):
            super().__init__(options)
            self.connector = connector_class(options)
            self.table = _require_table(self.connector, options.get("table"))

        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType | str:
            return self.connector.schema(self.table)

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(self.connector, self.table)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(
                self.connector,
                self.table,
                json.loads(self.options.get(_RESUME_FROM, "{}")),
            )

    return ConnectorSource
