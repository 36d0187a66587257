"""The table catalog: source table metadata combined with the caller's sync configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.functions.fields import Field
from sluiceway.functions.sql import literal, is_in
from sluiceway.operators.conform import as_schema
from sluiceway.operators.reshape import with_columns
from sluiceway.plans.table import Mode
from sluiceway.session import collect_bounded
from sluiceway.sources.connector import TableInfo
from sluiceway.sources.landing import SCHEMAS

SCD_TYPES = ("SCD_TYPE_1", "SCD_TYPE_2", "APPEND_ONLY")

_MAX_CONFIGURED_TABLES = 10_000


@dataclass(frozen=True)
class TableSpec:
    """Sync configuration for one source table. Omitted settings default to the source's metadata.

    :param scd_type: ``SCD_TYPE_1``, ``SCD_TYPE_2`` or ``APPEND_ONLY`` (case-insensitive).
    :param tie_break: for typed sources, columns that break ties between upserts with the same key and sequence.
    :param options: passed to the source on every read of this table.
    :param source_name: the source to read from when multiple sources are provided.
    """

    table_name: str
    dest_table: str | None = None
    dest_catalog: str | None = None
    dest_schema: str | None = None
    scd_type: str | None = None
    keys: Sequence[str] = ()
    sequence_by: str | None = None
    tie_break: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    source_name: str | None = None


def build_catalog(
    spark: SparkSession, specs: Sequence[TableSpec], infos: Sequence[TableInfo] = ()
) -> DataFrame:
    """Build a catalog DataFrame from table specs and optional source metadata, with ``spec_id`` starting at 0."""
    rows = [
        vars(spec) | {"spec_id": spec_id, "key_override": list(spec.keys)}
        for spec_id, spec in enumerate(specs)
    ]
    for row, info in zip(rows, infos):
        row |= {
            "primary_keys": list(info.keys),
            "cursor_field": info.cursor,
            "ingestion_type": info.mode,
        }
    schema = as_schema(SCHEMAS["sync_tables"])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def resolve_catalog(catalog: DataFrame) -> DataFrame:
    """Add each configuration's effective settings and a ``problem`` column with its first validation error, if any.

    The caller's keys and sequence column override the source's. A destination is qualified only if both its catalog
    and its schema are given.
    """
    scd_expr = "coalesce(upper(scd_type), 'SCD_TYPE_1')"
    declared_mode = (
        "coalesce(ingestion_type, IF(cursor_field IS NULL, 'snapshot', 'cdc'))"
    )
    qualifier = "coalesce(concat(dest_catalog, '.', dest_schema, '.'), '')"
    settings = {
        "destination": f"concat({qualifier}, coalesce(dest_table, table_name))",
        "mode": f"IF({scd_expr} = 'APPEND_ONLY', 'append', {declared_mode})",
        "scd": scd_expr,
        "key_columns": "IF(array_size(key_override) > 0, key_override, coalesce(primary_keys, array()))",
        "sequence_column": "coalesce(sequence_by, cursor_field)",
    }
    error_expr = f"""CASE
        WHEN NOT {is_in("scd", SCD_TYPES)} THEN 'bad_scd'
        WHEN NOT {is_in("mode", Mode)} THEN 'bad_mode'
        WHEN mode <> 'append' AND array_size(key_columns) = 0 THEN 'no_keys'
        WHEN startswith(mode, 'cdc') AND sequence_column IS NULL THEN 'no_sequence' END"""
    return with_columns(with_columns(catalog, settings), {"problem": error_expr})


def collect_configs(catalog: DataFrame, source_name: str | None = None) -> list[Row]:
    """Collect the catalog rows in ``spec_id`` order, optionally filtered to one source."""
    configs_df = (
        catalog
        if source_name is None
        else catalog.where(f"source_name = {literal(source_name)}")
    )
    return sorted(
        collect_bounded(configs_df, _MAX_CONFIGURED_TABLES, "configured tables"),
        key=lambda row: row.spec_id,
    )


def get_configs_by_table(
    catalog: DataFrame, source_name: str | None = None
) -> dict[str, Row]:
    """Map each table name to its first configuration, which supplies the table's source metadata."""
    configs_by_table: dict[str, Row] = {}
    for config in collect_configs(catalog, source_name):
        configs_by_table.setdefault(config.table_name, config)
    return configs_by_table


def get_fields(config: Row | None) -> list[Field]:
    """Return a configuration's named fields. Duplicates keep the first type and are ``required`` if any entry is."""
    fields: dict[str, Field] = {}
    for entry in (config and config.field_list) or []:
        if entry and entry.name is not None:
            existing = fields.get(entry.name, Field(*entry))
            fields[entry.name] = existing._replace(
                required=bool(existing.required or entry.required)
            )
    return list(fields.values())
