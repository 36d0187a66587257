"""Synchronize destination tables with landed records."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.operators.changes import IS_DELETE
from sluiceway.operators.relations import KeySet, anti_join
from sluiceway.operators.reshape import union_all
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.session import (
    cached,
    collect_bounded,
    configure,
    empty_frame,
    run_concurrently,
    new_work_folder,
)
from sluiceway.sources.records import (
    LANDING_ORDER,
    UNLISTED_PARENT,
    from_quarantine_rows,
)
from sluiceway.streaming.runner import BatchHandler, drain, get_stream_id
from sluiceway.tables import (
    AppendOnceTable,
    CurrentTable,
    EmptyExtract,
    HistoryTable,
    SnapshotHistoryTable,
    SplitTable,
    Table,
)

_MAX_RUNS_PER_BATCH = 100_000
_MAX_FOLDER_NAME_LENGTH = 200


class Sync:
    """Syncs a set of source tables to their destinations, each stored at ``<root>/<table name>``.

    Rejected records are written to the shared :attr:`quarantine` with the rejection reason. Every method is
    safe to retry after an interruption: committed writes are skipped and incomplete ones are rerun. If no
    ``root`` is given, the tables are written to a new work folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        tables: Iterable[SourceTable],
        quarantine: str = "_quarantine",
    ):
        self.spark = configure(spark)
        self.root = (root or new_work_folder(spark, "sync")).rstrip("/")
        self.tables = {}
        for table in tables:
            if table.name in self.tables:
                raise ValueError(f"two tables have the destination {table.name}")
            if missing := set(table.parents) - set(self.tables):
                raise ValueError(
                    f"table {table.name} must come after its parents {sorted(missing)}"
                )
            self.tables[table.name] = table
        self.targets = {
            name: self._target(table) for name, table in self.tables.items()
        }
        self.quarantine = Table(spark, f"{self.root}/{quarantine}")

    def path(self, name: str) -> str:
        """Return the path of a table's folder under the root."""
        return f"{self.root}/{to_folder_name(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a destination table."""
        return self.targets[name].read()

    def open_rejects(self) -> DataFrame:
        """Return the unresolved rejected records. The :attr:`quarantine` itself is an append-only log.

        Child records rejected for a missing parent are revalidated: those that have since been accepted are
        excluded, and the rest are returned with their current rejection reason.
        """
        rejected_df = self.quarantine.read()
        for table in filter(_depends_on_parents, self.tables.values()):
            orphans_df = from_quarantine_rows(
                rejected_df.filter(_orphan_condition(table))
            )
            validated_df = table.checked(
                orphans_df, {name: self.read(name) for name in table.parents}
            )
            rejected_df = union_all(
                [
                    rejected_df.filter(f"NOT {_orphan_condition(table)}"),
                    table.rejected(validated_df),
                ]
            )
        return rejected_df

    def follow(
        self,
        records: DataFrame,
        after_batch: BatchHandler | None = None,
        commit_per_run: bool = False,
    ) -> None:
        """Process all available records from a stream into the non-snapshot tables.

        Each set of tables has its own checkpoint, so a newly added table is read from the beginning. Replaying
        records is idempotent for keyed tables; a table without keys always gets a dedicated checkpoint.

        :param after_batch: callback that updates derived tables after a batch is applied to the keyed tables.
        :param commit_per_run: apply a batch's sync runs sequentially, with a separate commit for each.
        """
        streaming_tables = [
            table for table in self.tables.values() if table.mode is not Mode.SNAPSHOT
        ]
        for table in streaming_tables:
            if not table.keys:
                self._follow(records, [table], None, commit_per_run)
        if keyed_tables := [table for table in streaming_tables if table.keys]:
            self._follow(records, keyed_tables, after_batch, commit_per_run)

    def apply(self, records: DataFrame, label: str) -> None:
        """Apply one batch of records to all non-snapshot tables. Writes are idempotent per ``label``."""
        tables = [
            table for table in self.tables.values() if table.mode is not Mode.SNAPSHOT
        ]
        with cached(records):
            self._apply(records, tables, partial(self._add_changes, label=label), label)

    def load_listings(self, records: DataFrame, runs: Mapping[str, int]) -> None:
        """Replace the snapshot tables with full extracts; ``runs`` maps each endpoint to its extract's sync run.

        An extract with no valid records raises ``EmptyExtract`` instead of truncating an existing table.
        """

        def write_snapshot(table: SourceTable, changes: DataFrame) -> None:
            target = self.targets[table.name]
            run = runs.get(table.endpoint, 0)
            if target.exists() and changes.isEmpty() and not target.read().isEmpty():
                raise EmptyExtract(
                    f"run {run} lists nothing for {table.name}; its rows are kept"
                )
            if table.history:
                target.apply(table.reduce(changes), run, allow_empty=True)
            else:
                target.replace(table.reduce(changes))

        tables = [
            table for table in self.tables.values() if table.mode is Mode.SNAPSHOT
        ]
        with cached(records):
            self._apply(records, tables, write_snapshot, "")

    def _follow(
        self,
        records: DataFrame,
        tables: Sequence[SourceTable],
        after_batch: BatchHandler | None,
        commit_per_run: bool,
    ) -> None:
        def apply_batch(batch_df: DataFrame, label: str) -> None:
            self._apply(
                batch_df, tables, partial(self._add_changes, label=label), label
            )
            if after_batch:
                after_batch(batch_df, label)

        def handle_batch(batch_df: DataFrame, label: str) -> None:
            # Cache the batch so that records are parsed only once, regardless of how many tables read them.
            with cached(batch_df):
                for _, df, commit_label in (
                    split_by_run(batch_df, label)
                    if commit_per_run
                    else [(None, batch_df, label)]
                ):
                    apply_batch(df, commit_label)

        drain(
            records,
            handle_batch,
            f"{self.root}/_checkpoints/{_hash_names(table.name for table in tables)}",
        )

    def _add_changes(self, table: SourceTable, changes: DataFrame, label: str) -> None:
        if table.mode is Mode.APPEND:
            self.targets[table.name].append(
                changes.filter(f"NOT {IS_DELETE}").drop(IS_DELETE), label
            )
        else:
            self.targets[table.name].merge(changes, label)

    def _add_rejects(self, rejects: DataFrame, label: str) -> None:
        """Append rejects that are not already quarantined. Only a snapshot load or another stream can repeat one."""
        if any(
            not label or get_stream_id(commit.label) != get_stream_id(label)
            for commit in self.quarantine.commits()
        ):
            dedup_keys = ["table_name", "landing_id", "position"]
            rejects = anti_join(
                rejects,
                KeySet.of(rejects, dedup_keys[:2]).pick(self.quarantine.read()),
                dedup_keys,
            )
        self.quarantine.append(rejects, label)

    def _apply(
        self,
        records: DataFrame,
        tables: Sequence[SourceTable],
        write: Callable[[SourceTable, DataFrame], None],
        label: str,
    ) -> None:
        """Write the tables and the quarantine concurrently, with parent tables written before their children."""

        def validate(table: SourceTable, source_df: DataFrame) -> DataFrame:
            if table.name in cached_dfs:
                return cached_dfs[table.name]
            return table.checked(
                source_df, {name: self.read(name) for name in table.parents}
            )

        def write_table(table: SourceTable) -> None:
            write(
                table,
                table.accepted(
                    validate(table, self._with_orphans(table, records, label))
                ),
            )

        def write_quarantine() -> None:
            # Only columns that can cause a rejection need to be cast.
            pruned_tables = (
                table if table.strict else table.narrowed() for table in tables
            )
            self._add_rejects(
                union_all(
                    table.rejected(validate(table, records)) for table in pruned_tables
                ),
                label,
            )

        with ExitStack() as stack:
            # In a strict table any column can cause a rejection, so both writes share one cached conversion.
            strict_tables = (
                table for table in tables if table.strict and not table.parents
            )
            cached_dfs = {
                table.name: stack.enter_context(cached(table.checked(records)))
                for table in strict_tables
            }
            pending = tables
            while pending:
                pending_names = {table.name for table in pending}
                writes = [
                    partial(write_table, table)
                    for table in pending
                    if pending_names.isdisjoint(table.parents)
                ]
                pending = [
                    table
                    for table in pending
                    if not pending_names.isdisjoint(table.parents)
                ]
                run_concurrently(
                    self.spark, writes if pending else [*writes, write_quarantine]
                )

    def _with_orphans(
        self, table: SourceTable, records: DataFrame, label: str
    ) -> DataFrame:
        """Add the quarantined child records whose missing parent arrived in this batch."""
        if not _depends_on_parents(table) or not self.quarantine.exists():
            return records
        orphans_df = self.quarantine.read().filter(_orphan_condition(table))
        pending_df = orphans_df.selectExpr(
            "parent_path AS _scope", "string(NULL) AS _problem", "struct(*) AS _orphan"
        )
        # Reparse only the orphans whose parent has arrived.
        pending_df = union_all([pending_df, empty_frame(self.spark, table.schema)])
        joined_df = union_all(
            join(pending_df, self.targets[name].written_by(label))
            for name, join in table.parents.items()
        )
        return union_all(
            [
                records,
                from_quarantine_rows(
                    joined_df.filter("_problem IS NULL").select("_orphan.*")
                ),
            ]
        )

    def _target(self, table: SourceTable) -> Table:
        spark, path = self.spark, self.path(table.name)
        if table.mode is Mode.SNAPSHOT:
            return (
                SnapshotHistoryTable(spark, path, table.keys)
                if table.history
                else Table(spark, path)
            )
        if table.mode is Mode.APPEND:
            return (
                AppendOnceTable(spark, path, table.keys, LANDING_ORDER)
                if table.keys
                else Table(spark, path)
            )
        if table.split_by and not table.history:
            return SplitTable(
                spark, path, table.split_by, table.keys, table.sequence, LANDING_ORDER
            )
        table_class = HistoryTable if table.history else CurrentTable
        return table_class(spark, path, table.keys, table.sequence, LANDING_ORDER)


def split_by_run(
    batch_df: DataFrame, label: str
) -> Iterator[tuple[int | None, DataFrame, str]]:
    """Yield each sync run in a batch in ascending order, with its records and a run-specific label."""
    runs = collect_bounded(
        batch_df.select("_run").distinct(), _MAX_RUNS_PER_BATCH, "sync runs in a batch"
    )
    for (run,) in sorted(runs) or [(None,)]:
        yield run, batch_df.filter(f"_run <=> {literal(run)}"), f"{label}.{run}"


def to_folder_name(table_name: str) -> str:
    """Sanitize a table name into a single path segment, adding a hash to altered names to avoid collisions."""
    sanitized = re.sub(r"^\.|[^A-Za-z0-9_.-]", "-", table_name)[
        :_MAX_FOLDER_NAME_LENGTH
    ]
    return (
        sanitized
        if sanitized and sanitized == table_name
        else f"{sanitized}-{_hash_names([table_name])}"
    )


def _depends_on_parents(table: SourceTable) -> bool:
    return bool(table.parents) and not table.prepare and table.mode is not Mode.SNAPSHOT


def _orphan_condition(table: SourceTable) -> str:
    return f"(table_name <=> {literal(table.name)} AND reason <=> '{UNLISTED_PARENT}')"


def _hash_names(names: Iterable[str]) -> str:
    return hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()[:12]
