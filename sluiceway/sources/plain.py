"""Adapters for non-connector sources: any registered Spark data source or any DataFrame.

These sources describe their table through the schema. Field metadata may set ``primary_key``, ``cursor`` or
``delete_flag``; anything not declared there must come from the caller's table spec.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sluiceway.operators.conform import as_schema
from sluiceway.session import configure
from sluiceway.sources.connector import Offset, TableInfo


def annotate_schema(
    schema: str | StructType,
    keys: Sequence[str],
    cursor: str | None = None,
    delete_flag: str | None = None,
) -> StructType:
    """Return the schema with field metadata marking its primary key, cursor and delete flag columns."""

    def annotate_field(field: StructField) -> StructField:
        columns_by_role = {
            "primary_key": keys,
            "cursor": [cursor],
            "delete_flag": [delete_flag],
        }
        role_metadata = {
            role: True for role, names in columns_by_role.items() if field.name in names
        }
        return StructField(
            field.name, field.dataType, field.nullable, field.metadata | role_metadata
        )

    return StructType([annotate_field(field) for field in as_schema(schema)])


class RegisteredSource:
    """A single-table source backed by the built-in or registered Spark data source ``name``."""

    def __init__(self, spark: SparkSession, name: str, **options: str):
        self.spark = configure(spark)
        self.name = name
        self.options = options

    def describe(self, table: str, **options: str) -> TableInfo:
        return _infer_table_info(self.read(table, **options).schema, has_changes=False)

    def read(self, table: str, **options: str) -> DataFrame:
        return (
            self.spark.read.format(self.name).options(**self.options | options).load()
        )

    def stream(
        self, table: str, resume_from: Offset | None = None, **options: str
    ) -> DataFrame:
        return (
            self.spark.readStream.format(self.name)
            .options(**self.options | options)
            .load()
        )


class DataFrameSource:
    """A source backed by a DataFrame, treated as CDC if it is streaming or declares a cursor, else as a snapshot."""

    def __init__(self, rows: DataFrame):
        self.spark = configure(rows.sparkSession)
        self.rows = rows

    def describe(self, table: str, **options: str) -> TableInfo:
        return _infer_table_info(self.rows.schema, has_changes=self.rows.isStreaming)

    def read(self, table: str, **options: str) -> DataFrame:
        return self.rows

    def stream(
        self, table: str, resume_from: Offset | None = None, **options: str
    ) -> DataFrame:
        return self.rows


def _infer_table_info(schema: StructType, has_changes: bool) -> TableInfo:
    keys, cursors, delete_flags = (
        [field.name for field in schema if field.metadata.get(role)]
        for role in ("primary_key", "cursor", "delete_flag")
    )
    mode = "cdc_with_deletes" if delete_flags else "cdc" if has_changes else None
    return TableInfo(
        keys,
        next(iter(cursors), None),
        mode,
        delete_flag=next(iter(delete_flags), None),
    )
