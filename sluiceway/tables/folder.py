"""A Parquet table stored as a folder of immutable commits.

Each write goes to a new subfolder and becomes visible only once Spark creates its ``_SUCCESS`` marker. A failed
write therefore leaves the table unchanged, and nothing is ever overwritten or deleted. A write can have a
label, such as a streaming batch ID, which acts as an idempotency key: repeating a labelled write is a no-op.
A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.functions.sql import quote, quote_path
from sluiceway.storage import Storage

# Partition columns that identify the commit and, for split tables, the member table.
COMMIT, MEMBER = "_commit", "_table"
FULL, DELTA = "full", "delta"

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"{COMMIT}=(\d{{10}})-({FULL}|{DELTA})-[0-9a-f]{{8}}-({_LABEL_PATTERN.pattern})"
)

# A page is the smallest unit a range scan decodes. Parquet's default row limit per page is five times this value.
_SORTED_PAGE_ROWS = 4_000


class TableNotWritten(LookupError):
    """Raised when a table is read before its first successful commit."""


@dataclass(frozen=True)
class Commit:
    """A completed write. A full commit supersedes all earlier commits; a delta commit adds to them."""

    version: int
    kind: str
    label: str
    path: str


class Table:
    """A table that supports appends and full replacement.

    :param sort_by: sort columns for each commit. Range filters on the first column skip non-matching files and pages.
        The order is descending with nulls first, so open and latest rows share the first page regardless of size.
    :param split_by: column to partition each commit by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str] = (),
        split_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.sort_by = tuple(sort_by)
        self.split_by = split_by
        self._storage = Storage(spark, self.path)
        self._schema: StructType | None = None
        self._complete: set[str] = set()

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        commits = []
        for name in self._storage.names(self.path):
            match = _COMMIT_FOLDER_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and (
                path in self._complete or self._storage.exists(f"{path}/_SUCCESS")
            ):
                self._complete.add(path)
                commits.append(Commit(int(match[1]), match[2], match[3], path))
        return commits

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current table state."""
        commits = self.commits()
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.kind == FULL),
                default=0,
            ) :
        ]

    def superseded_folders(self) -> list[str]:
        """Return obsolete commit folders, which a retention job can delete once existing readers finish."""
        commits = self.commits()
        # Retain the last labelled commit, because a restarted job uses its label to determine where to resume.
        retained = [
            *self.live_commits(),
            *[commit for commit in commits if commit.label][-1:],
        ]
        return [commit.path for commit in commits if commit not in retained]

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed. Always false for an empty label."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.stored().drop(COMMIT)

    def stored(self) -> DataFrame:
        """Return all rows in the live commits with their ``_commit``, a string that sorts in commit order."""
        return self._scan(self.live_commits())

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._scan(
            [commit for commit in self.commits() if commit.label == label]
        ).drop(COMMIT)

    def append(self, rows: DataFrame, label: str = "") -> None:
        self._commit(rows, DELTA, label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        self._commit(rows, FULL, label)

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        self._commit(self.read(), FULL, "")

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        if self.has(label):
            return
        prior_commits = self.live_commits()
        # Cache the schema only if it is known to match every live commit; otherwise the next read infers it.
        is_schema_known = (
            kind == FULL
            or not prior_commits
            or _schemas_match(self._schema, rows.schema)
        )
        partition_columns = [MEMBER] if self.split_by else []
        output_df = (
            rows.selectExpr("*", f"string({quote(self.split_by)}) AS {MEMBER}")
            if partition_columns
            else rows
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.sort_by:
            sort_order = [
                desc_nulls_first(quote_path(column)) for column in self.sort_by
            ]
            output_df = output_df.repartitionByRange(*sort_order).sortWithinPartitions(
                *partition_columns, *sort_order
            )
            options["parquet.page.row.count.limit"] = str(_SORTED_PAGE_ROWS)
        writer = output_df.write.options(**options)
        writer.partitionBy(*partition_columns).parquet(
            f"{self.path}/{_next_commit_folder(prior_commits, kind, label)}"
        )
        self._schema = rows.schema if is_schema_known else None

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise TableNotWritten(self.path)
        reader = self.spark.read.option("basePath", self.path)
        paths = [commit.path for commit in commits]
        if self._schema is None:
            # Schema merging lets later commits add columns, which are read as null from earlier commits.
            self._schema = (
                reader.option("mergeSchema", "true")
                .parquet(*paths)
                .drop(COMMIT, MEMBER)
                .schema
            )
        schema = StructType([*self._schema, StructField(COMMIT, StringType())])
        return (
            reader.schema(schema).parquet(*paths).selectExpr(*map(quote, schema.names))
        )


def _next_commit_folder(prior_commits: Sequence[Commit], kind: str, label: str) -> str:
    """Generate a unique folder name for the next commit, avoiding collisions with failed attempts."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label may hold letters, digits, dots, dashes and underscores, not {label!r}"
        )
    version = prior_commits[-1].version + 1 if prior_commits else 0
    return f"{COMMIT}={version:010d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"


def _schemas_match(left: StructType | None, right: StructType) -> bool:
    return left is not None and left.simpleString() == right.simpleString()
