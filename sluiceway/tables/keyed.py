"""Tables with one row per key.

Parquet has no ``MERGE``, and the cost of rewriting a table on every batch grows with its size. These tables use
merge-on-read instead: each batch writes only upserts and tombstones, reads select the latest row per key, and
compaction runs only once the deltas reach a significant fraction of the table size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from sluiceway.functions.sql import quote, quote_path
from sluiceway.operators.changes import (
    IS_DELETE,
    VALID_FROM,
    VALID_TO,
    keep_first,
    keep_last,
    build_change_feed,
    with_validity,
)
from sluiceway.operators.compare import distinct_rows, hash_columns
from sluiceway.operators.relations import KeySet, anti_join
from sluiceway.operators.reshape import union_all
from sluiceway.operators.snapshots import diff
from sluiceway.storage import Storage
from sluiceway.tables.folder import COMMIT, DELTA, FULL, Commit, Table

# Below this size, shuffling the table is cheaper than running the extra job needed to avoid the shuffle.
LARGE_TABLE_BYTES = 128 * 2**20

_DEFINITION_FILE = "_definition.json"
_CONTENT_HASH = "_content_hash"

# Compact once there are this many deltas and their total size reaches this fraction of the base commit.
_COMPACT_AFTER = 8
_COMPACTION_RATIO = 0.25


class KeyedTable(Table):
    """A table with upserts and deletes by key. The row with the highest ``order`` wins, by default the last written.

    Tombstones are retained so that an older, late-arriving upsert cannot restore a deleted key. ``read`` excludes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, sort_by)
        self.keys = list(keys)
        self.order = list(order)
        self._defined = False

    def state(self, scope: KeySet | None = None, where: str | None = None) -> DataFrame:
        """Return the latest row for each key, including tombstones.

        :param scope: key set to filter by. It must contain only key columns.
        :param where: predicate pushed down to the file scan. If it matches a row, it must also match all later
            rows for that key.
        """

        def scan(commits: Sequence[Commit]) -> DataFrame:
            rows = self._scan(commits)
            rows = rows.filter(where) if where else rows
            return scope.pick(rows) if scope else rows

        def deduplicate(rows: DataFrame) -> DataFrame:
            return keep_last(rows, self.keys, [*self.order, COMMIT])

        live_commits = self.live_commits()
        # Keys are unique within each commit.
        base_commits = live_commits[:1]
        delta_commits = live_commits[1:]
        if not delta_commits:
            return scan(live_commits).drop(COMMIT)
        if scope is None and self._size(base_commits) > LARGE_TABLE_BYTES:
            changed_keys = KeySet.of(scan(delta_commits), self.keys)
            if changed_keys.is_small:
                # Deduplicate only the changed keys to avoid shuffling the rest of a large table.
                merged_df = deduplicate(
                    changed_keys.pick(scan(base_commits)).unionByName(
                        scan(delta_commits)
                    )
                )
                return (
                    changed_keys.skip(scan(base_commits))
                    .unionByName(merged_df)
                    .drop(COMMIT)
                )
        return deduplicate(scan(live_commits)).drop(COMMIT)

    def read(self, scope: KeySet | None = None, where: str | None = None) -> DataFrame:
        """Return the current rows, excluding tombstones. See :meth:`state` for the arguments."""
        return (
            self.state(scope, where)
            .filter(f"NOT {IS_DELETE}")
            .drop(IS_DELETE, _CONTENT_HASH)
        )

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Upsert rows, or delete those flagged by an ``_is_delete`` column."""
        self._commit(
            keep_last(build_change_feed(changes), self.keys, self.order or [IS_DELETE]),
            DELTA,
            label,
        )

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows that are already unique by key, skipping the deduplication shuffle."""
        self._commit(build_change_feed(rows), DELTA, label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table with rows that are unique by key."""
        self._commit(build_change_feed(rows), FULL, label)

    def restate(
        self,
        rows: DataFrame,
        label: str = "",
        *,
        scope: KeySet | None = None,
        where: str | None = None,
    ) -> None:
        """Replace a subset of the table with ``rows``, deleting any other keys in that subset.

        The subset is selected as in :meth:`state`. ``rows`` must be unique by key. Only the differences are written.
        """
        if self.exists():
            changes = diff(
                self.read(scope, where).select(*map(quote, rows.columns)),
                rows,
                self.keys,
            )
            rows = changes.selectExpr(
                *map(quote, rows.columns), f"change_type = 'delete' AS {IS_DELETE}"
            )
        self.append(rows, label)

    def compact(self) -> None:
        self._commit(self.state(), FULL, "")

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        if self.has(label):
            return
        self._define()
        # Compact before writing so that the previous rows for the written keys remain in the live commits.
        if kind == DELTA:
            self._compact_if_due()
        super()._commit(rows, kind, label)

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(self._storage.size(commit.path) for commit in commits)

    def _compact_if_due(self) -> None:
        commits = self.live_commits()
        if (
            len(commits) > _COMPACT_AFTER
            and self._size(commits[1:]) >= self._size(commits[:1]) * _COMPACTION_RATIO
        ):
            self.compact()

    def _define(self) -> None:
        """Persist ``keys`` and ``order`` for readers, or raise if they differ from the stored definition."""
        if self._defined:
            return
        path = f"{self.path}/{_DEFINITION_FILE}"
        definition = {"keys": self.keys, "order": self.order}
        if not self._storage.exists(path):
            self._storage.write_text(path, json.dumps(definition))
        elif (
            stored_definition := json.loads(self._storage.read_text(path))
        ) != definition:
            raise ValueError(
                f"{self.path} was created with {stored_definition}, not {definition}"
            )
        self._defined = True


class CurrentTable(KeyedTable):
    """SCD type 1 table with the latest row per key. Merges do not read the table, so cost depends only on batch size.

    Sequence ties go to deletes, then to the highest ``tie_break``, which defaults to a hash of the row's content.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence_by: str,
        tie_break: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, keys, [quote_path(sequence_by), *_tie_break_columns(tie_break)]
        )
        self.sequence_by = sequence_by
        self.tie_break = tuple(tie_break)

    def merge(self, changes: DataFrame, label: str = "") -> None:
        super().merge(
            _prepare_changes(changes, self.sequence_by, self.tie_break), label
        )


class HistoryTable(KeyedTable):
    """SCD type 2 table with a ``[valid_from, valid_to)`` range per version. Breaks ties like :class:`CurrentTable`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence_by: str,
        tie_break: Sequence[str] = (),
    ):
        super().__init__(spark, path, [*keys, VALID_FROM], sort_by=[VALID_TO, *keys])
        self.entity_keys = list(keys)
        self.sequence_by = sequence_by
        self.tie_break = tuple(tie_break)

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Open, close and split versions. Only new versions and those whose ``valid_to`` changed are written."""
        if self.has(label):
            return
        feed = _prepare_changes(changes, self.sequence_by, self.tie_break)
        version_keys = [*self.entity_keys, self.sequence_by]
        tie_breakers = _tie_break_columns(self.tie_break)
        if not self.exists():
            self.append(
                with_validity(
                    keep_last(feed, version_keys, tie_breakers),
                    self.entity_keys,
                    self.sequence_by,
                ),
                label,
            )
            return
        # Versions that end before the batch starts cannot change, so the scan skips them. A stale row for such a
        # version may still appear open, but it is closed again below and then removed by the same filter.
        batch_start = feed.selectExpr(f"min({quote_path(self.sequence_by)})").scalar()
        validity_filter = isnull(VALID_TO) | (col(VALID_TO) >= batch_start)
        existing_df = KeySet.of(feed, self.entity_keys).pick(
            self.stored().filter(validity_filter)
        )
        existing_df = existing_df.drop(VALID_FROM).withColumnRenamed(
            VALID_TO, "_was_to"
        )
        deduplicated_df = keep_last(
            union_all([feed, existing_df]), version_keys, [*tie_breakers, COMMIT]
        )
        versions = with_validity(
            deduplicated_df, self.entity_keys, self.sequence_by
        ).filter(validity_filter)
        changed_versions = versions.filter(
            f"{COMMIT} IS NULL OR NOT ({VALID_TO} <=> _was_to)"
        )
        self.append(changed_versions.drop(COMMIT, "_was_to"), label)


class AppendOnceTable(Table):
    """An append-only table that deduplicates by key and never updates a row.

    For each new key, the first row ordered by the ``first_by`` expressions is stored. Without ``first_by``, rows
    sharing a key must be exact duplicates. A batch scans only the stored keys within its own key range, so
    unordered keys, such as random IDs, should have the event time as their leading column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        first_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, sort_by=keys)
        self.keys = list(keys)
        self.first_by = list(first_by)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows whose keys are not already in the table."""
        if self.has(label):
            return
        new_rows = (
            keep_first(rows, self.keys, self.first_by)
            if self.first_by
            else distinct_rows(rows)
        )
        if self.exists():
            new_rows = anti_join(
                new_rows, KeySet.of(rows, self.keys).pick(self.read()), self.keys
            )
        super().append(new_rows, label)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open any table written by this library for reading, detecting whether it is keyed."""
    storage = Storage(spark, path)
    path = path.rstrip("/")
    if storage.exists(f"{path}/{_DEFINITION_FILE}"):
        return KeyedTable(
            spark, path, **json.loads(storage.read_text(f"{path}/{_DEFINITION_FILE}"))
        )
    return Table(spark, path)


def _tie_break_columns(tie_break: Sequence[str]) -> list[str]:
    return [IS_DELETE, *map(quote_path, tie_break or [_CONTENT_HASH])]


def _prepare_changes(
    changes: DataFrame, sequence_by: str, tie_break: Sequence[str]
) -> DataFrame:
    feed = build_change_feed(changes).filter(f"{quote_path(sequence_by)} IS NOT NULL")
    return (
        feed
        if tie_break
        else feed.selectExpr("*", f"{hash_columns(feed.schema)} AS {_CONTENT_HASH}")
    )
