"""Materialise intermediate tables on shared storage so they survive executor loss."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import new_work_folder
from sluiceway.storage import Storage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_table(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` to a new folder under ``spark.checkpoint.dir``. Use for data a returned DataFrame reads."""
    return write_table(df, new_work_folder(df.sparkSession, purpose))


class ScratchDir:
    """Temporary folder under ``spark.checkpoint.dir`` for intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = new_work_folder(spark, purpose)
        self._storage = Storage(spark, self.folder)
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.folder}/{next(self._numbers)}")

    def close(self) -> None:
        """Delete the temporary folder owned by this instance."""
        self._storage.remove(self.folder)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *failure) -> None:
        self.close()
