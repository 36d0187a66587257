"""Register tables as views in the session catalog so they can be queried by name."""

from __future__ import annotations

import hashlib
import re

from sluiceway.functions.sql import literal, is_in, quote, quote_path
from sluiceway.operators.changes import IS_DELETE
from sluiceway.storage import Storage
from sluiceway.tables.folder import COMMIT, MEMBER, Table
from sluiceway.tables.keyed import KeyedTable

SESSION_CATALOG = "spark_catalog"


def view_name(destination: str) -> str:
    """Return the view name for a destination given as ``table`` or ``catalog.schema.table``.

    Only the session catalog supports views, so any other catalog name becomes a schema prefix:
    ``main.shop.orders`` maps to ``main_shop.orders``. Invalid characters in an identifier are replaced with
    underscores, and a checksum is appended to that identifier.
    """
    parts = destination.split(".")
    if len(parts) != 3:
        return _sanitize_identifier(destination)
    catalog, schema, name = parts
    return f"{_sanitize_identifier(schema if catalog == SESSION_CATALOG else f'{catalog}_{schema}')}.{_sanitize_identifier(name)}"


def publish(table: Table, destination: str) -> None:
    """Expose the table's current rows as the view ``view_name(destination)``. Call after each sync.

    The files are registered as an external table partitioned by commit. The view selects the live commits and filters
    out tombstones and superseded rows, so no data is copied and readers always see a consistent snapshot.
    """
    spark = table.spark
    view = view_name(destination)
    schema = table.stored().schema.toDDL()
    location = Storage(spark, table.path).qualified(table.path)
    if "." in view:
        schema_location = (
            f"{location.rpartition('/')[0]}/_schemas/{view.partition('.')[0]}"
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote(view.partition('.')[0])} LOCATION {literal(schema_location)}"
        )
    external_table = quote_path(f"{view}__stored_{_checksum(location + schema)}")
    columns, partitions = (
        (f"{schema}, {MEMBER} string", f"{COMMIT}, {MEMBER}")
        if table.split_by
        else (schema, COMMIT)
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({columns}) USING parquet"
        f" PARTITIONED BY ({partitions}) LOCATION {literal(location)}"
    )
    spark.sql(f"ALTER TABLE {external_table} RECOVER PARTITIONS")

    live_commit_ids = (
        commit.path.rpartition(f"{COMMIT}=")[2] for commit in table.live_commits()
    )
    source_sql = f"{external_table} WHERE {is_in(COMMIT, live_commit_ids)}"
    if isinstance(table, KeyedTable):
        latest_row_expr = (
            f"max_by(struct(*), struct({', '.join([*table.order, COMMIT])})) AS winner"
        )
        dedup_sql = f"SELECT {latest_row_expr} FROM {source_sql} GROUP BY {', '.join(map(quote_path, table.keys))}"
        source_sql = f"(SELECT winner.* FROM ({dedup_sql})) WHERE NOT {IS_DELETE}"
    select_list = ", ".join(map(quote, table.read().columns))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_path(view)} AS SELECT {select_list} FROM {source_sql}"
    )


def _sanitize_identifier(name: str) -> str:
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name)
    return (
        sanitized
        if sanitized and sanitized == name
        else f"{sanitized}_{_checksum(name)}"
    )


def _checksum(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:8]
