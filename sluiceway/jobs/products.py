"""Jobs for successive full snapshots of a product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.snapshots import diff_series
from sluiceway.session import new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.tables import SnapshotHistoryTable, SnapshotTable

_VALUE_COLUMNS = ("name", "price", "category")


def snapshot_sync_latest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply snapshots in order so that the products table matches the latest one."""
    table = SnapshotTable(
        spark, out or new_work_folder(spark, "products"), ["product_id"]
    )
    table.catch_up(Landing(spark, data_dir).read("product_snapshots"), "snapshot_no")
    return table.read()


def snapshot_sync_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply snapshots to an SCD Type 2 table, closing a version when its product changes or is removed."""
    table = SnapshotHistoryTable(
        spark, out or new_work_folder(spark, "product-history"), ["product_id"]
    )
    table.catch_up(Landing(spark, data_dir).read("product_snapshots"), "snapshot_no")
    return table.read().select("product_id", "valid_from", "valid_to", *_VALUE_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    changes = diff_series(
        Landing(spark, data_dir).read("product_snapshots"),
        ["product_id"],
        "snapshot_no",
    )
    return changes.select(
        "snapshot_no", "product_id", "change_type", *_VALUE_COLUMNS, "changed_columns"
    )
