"""Corpus preparation for cross-document operators."""

from __future__ import annotations

import importlib
import math
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

SPARK_CONF = {
    # Text lengths vary by orders of magnitude, so limit Arrow batches by bytes as well as by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that limit task memory, and pickle the package by value so its code ships with tasks."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)
    cloudpickle.register_pickle_by_value(importlib.import_module("sluiceway"))
    return spark


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, with their count and total text size."""

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Deduplicate ``documents`` by ``doc_id`` and compute size statistics.

        Rows with a null ``doc_id`` cannot be referenced and are dropped. Among duplicates, the row whose text sorts
        last is kept. Null text becomes the empty string. Other columns are preserved.
        """
        prepare(documents.sparkSession)
        df = documents.withColumns(
            {"doc_id": col("doc_id").cast("long"), "text": text_or_empty()}
        )
        df = df.filter("doc_id IS NOT NULL")
        doc_stats = df.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
        )
        n_documents, n_rows, n_bytes = doc_stats.agg(
            count("*"), F.sum("rows"), F.sum("bytes")
        ).first()
        if n_documents < (n_rows or 0):
            df = (
                df.groupBy("doc_id")
                .agg(expr("max_by(struct(*), text)").alias("row"))
                .select("row.*")
            )
        return cls(df, n_documents, n_bytes or 0)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("doc_id", "text")

    @property
    def decodable_texts(self) -> DataFrame:
        """The texts with invalid UTF-8, which Spark strings can contain, replaced by U+FFFD."""
        return self.rows.select("doc_id", make_valid_utf8("text").alias("text"))

    def parts_of(self, partition_bytes: int) -> int:
        """Return the number of partitions needed to hold about ``partition_bytes`` of text each."""
        return max(1, math.ceil(self.n_bytes / partition_bytes))

    def range_starts(self, n_ranges: int) -> list[int]:
        """Return the sorted lower bounds of up to ``n_ranges`` id ranges with roughly equal document counts."""
        if not self.n_documents:
            return []
        # Spark computes quantiles as doubles, which may not be actual ids, so take them from a hash-based sample.
        doc_ids = self.rows.select("doc_id")
        modulus = max(1, self.n_documents // max(1000, 16 * n_ranges))
        sample = doc_ids.filter(xxhash64("doc_id") % modulus == 0).union(
            doc_ids.agg(F.min("doc_id"))
        )
        sorted_ids = sample.toArrow()["doc_id"].sort()
        return sorted(
            {
                sorted_ids[i * len(sorted_ids) // n_ranges].as_py()
                for i in range(n_ranges)
            }
        )
