"""Tables that share a schema and are written together, such as one table per resource type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal, quote
from sluiceway.tables.keyed import CurrentTable


class SplitTable(CurrentTable):
    """One SCD type 1 table per value of ``split_by``, each stored in its own partitions.

    All tables are written in a single pass over a batch. Use ``member`` to read one table and ``read`` to read all.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str,
        keys: Sequence[str],
        sequence_by: str,
        tie_break: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, list(dict.fromkeys([split_by, *keys])), sequence_by, tie_break
        )
        self.split_by = split_by

    def member(self, value: str) -> DataFrame:
        """Return the current rows whose ``split_by`` column equals ``value``."""
        return self.read(where=f"{quote(self.split_by)} = {literal(value)}")
