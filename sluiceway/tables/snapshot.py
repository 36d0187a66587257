"""Tables loaded from successive full extracts of a source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal, quote
from sluiceway.operators.changes import (
    IS_DELETE,
    VALID_FROM,
    VALID_TO,
    build_change_feed,
)
from sluiceway.operators.relations import KeySet
from sluiceway.operators.snapshots import update_scd2_history, deduplicate_snapshot
from sluiceway.session import collect_bounded
from sluiceway.tables.folder import COMMIT, Table
from sluiceway.tables.keyed import KeyedTable

_LABEL_PREFIX = "extract."
_MAX_PENDING_EXTRACTS = 100_000


class EmptyExtract(ValueError):
    """Raised when an extract has no rows, which usually indicates a failed read rather than an empty source."""


class _ExtractLoader(Table):
    """Base class that applies each extract exactly once, in ascending version order."""

    entity_keys: list[str]

    def last_version(self) -> int | None:
        """Return the version of the last applied extract, or ``None`` if there is none."""
        labels = [
            commit.label
            for commit in self.commits()
            if commit.label.startswith(_LABEL_PREFIX)
        ]
        return int(labels[-1].removeprefix(_LABEL_PREFIX)) if labels else None

    def apply(
        self, extract: DataFrame, version: int, allow_empty: bool = False
    ) -> None:
        """Apply an extract unless the same or a later version has already been applied.

        Exact duplicates are dropped. Conflicting rows for a key fail the write and leave the table unchanged.
        """
        last_version = self.last_version()
        if last_version is not None and version <= last_version:
            return
        if not allow_empty and extract.isEmpty():
            raise EmptyExtract(f"extract {version} for {self.path} is empty")
        self._write_extract(
            deduplicate_snapshot(extract, self.entity_keys),
            version,
            f"{_LABEL_PREFIX}{version}",
        )

    def catch_up(self, extracts: DataFrame, version_column: str) -> None:
        """Apply all extracts newer than the last applied version, in order. With none, a new table is created empty."""
        column = quote(version_column)
        last_version = self.last_version()
        pending = extracts.filter(
            f"{column} IS NOT NULL"
            if last_version is None
            else f"{column} > {literal(last_version)}"
        )
        versions = collect_bounded(
            pending.select(column).distinct(), _MAX_PENDING_EXTRACTS, "pending extracts"
        )
        if not versions and not self.exists():
            self._write_extract(pending.drop(version_column), 0, "")
        for (version,) in sorted(versions):
            # Every collected version has at least one row, so skip the emptiness check.
            self.apply(
                extracts.filter(f"{column} = {literal(version)}").drop(version_column),
                version,
                allow_empty=True,
            )

    def _write_extract(self, extract: DataFrame, version: int, label: str) -> None:
        raise NotImplementedError


class SnapshotTable(_ExtractLoader):
    """SCD type 1 table that is fully replaced by each new extract."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.entity_keys = list(keys)

    def _write_extract(self, extract: DataFrame, version: int, label: str) -> None:
        self.replace(extract, label)


class SnapshotHistoryTable(_ExtractLoader, KeyedTable):
    """SCD type 2 table. Each extract closes versions of changed or missing rows and opens changed or new ones."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path, [*keys, VALID_FROM])
        self.entity_keys = list(keys)

    def state(self, scope: KeySet | None = None, where: str | None = None) -> DataFrame:
        """Return all versions without a shuffle: closed ones are stored once and open ones are in the latest commit."""
        closed_versions = self.stored().filter(f"{VALID_TO} IS NOT NULL").drop(COMMIT)
        versions = closed_versions.unionByName(
            build_change_feed(self.current())
        ).filter(where or "true")
        return scope.pick(versions) if scope else versions

    def current(self) -> DataFrame:
        """Return the open versions. Every commit contains all of them, so only the latest commit is scanned."""
        return (
            self._scan(self.live_commits()[-1:])
            .filter(f"{VALID_TO} IS NULL")
            .drop(COMMIT, IS_DELETE)
        )

    def _write_extract(self, extract: DataFrame, version: int, label: str) -> None:
        open_versions = self.current() if self.exists() else None
        self.append(
            update_scd2_history(open_versions, extract, self.entity_keys, version),
            label,
        )
