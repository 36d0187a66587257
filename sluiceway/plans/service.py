"""A paginated web service: its response envelope, its tables, and how to sync them from landed pages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.fields import Field
from sluiceway.functions.sql import literal, is_in
from sluiceway.operators.reshape import aggregate, union_all
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.landing import MAX_BATCH_BYTES, Landing
from sluiceway.sources.pages import (
    Envelope,
    aggregate_page_attempts,
    page_records,
    parse_pages,
)
from sluiceway.streaming.runner import BatchHandler
from sluiceway.tables import Table


class IncompleteListingError(RuntimeError):
    """Raised when a full listing is missing a page, since applying it would delete that page's rows."""


class Export(NamedTuple):
    """A table loaded from export files, and the reader for their records. The files' ``kind`` is its endpoint."""

    table: SourceTable
    read: Callable[[DataFrame], DataFrame]


class Derived(NamedTuple):
    """A table computed from other tables, and the function that syncs it under a root folder."""

    table: SourceTable
    sync: Callable[[Landing, str], Table]


@dataclass(frozen=True)
class Service:
    """Defines the tables built from a service's landed pages. ``name`` matches the pages' ``source_name``.

    :param discover: for a service with schema discovery, builds a table definition from its name, fields and keys.
    :param declare: for a service with no fixed table list, builds a definition from a name and the caller's options.
    :param upkeep: maintenance hook that every sync calls after each batch, with the batch's records and label.
    """

    name: str
    envelope: Envelope
    tables: Sequence[SourceTable] = ()
    discover: Callable[[str, Sequence[Field], Sequence[str]], SourceTable] | None = None
    exports: Sequence[Export] = ()
    derived: Sequence[Derived] = ()
    declare: Callable[[str, Mapping[str, str]], SourceTable | None] | None = None
    upkeep: Callable[[Sync, DataFrame, str], None] | None = None

    def offered(self) -> list[SourceTable]:
        """Return all statically declared tables: paginated, exported and derived."""
        return [
            *self.tables,
            *(entry.table for entry in (*self.exports, *self.derived)),
        ]

    def table(self, table: str | SourceTable) -> SourceTable:
        """Look up a declared table by name. A ``SourceTable`` is returned unchanged."""
        if isinstance(table, SourceTable):
            return table
        tables_by_name = {
            definition.name: definition
            for definition in (*self.tables, *(export.table for export in self.exports))
        }
        if table not in tables_by_name:
            raise KeyError(
                f"{self.name} has no table {table!r}; it has {sorted(tables_by_name)}"
            )
        return tables_by_name[table]

    def with_parents(self, tables: Iterable[str | SourceTable]) -> list[SourceTable]:
        """Return the given tables, preceded by the parent tables they depend on."""
        selected_tables = {table.name: table for table in map(self.table, tables)}
        parent_tables = {
            name: self.table(name)
            for table in selected_tables.values()
            for name in table.parents
        }
        return list((parent_tables | selected_tables).values())

    def pages(self, pages: DataFrame, endpoints: Iterable[str]) -> DataFrame:
        """Filter pages to this service and the given endpoints. The filter is pushed down to the file scan."""
        endpoints = sorted(set(endpoints))
        service_pages = pages.filter(f"source_name = {literal(self.name)}")
        return (
            service_pages
            if "*" in endpoints
            else service_pages.filter(is_in("endpoint", endpoints))
        )

    def records(self, pages: DataFrame, *endpoints: str) -> DataFrame:
        """Extract the records from the given endpoints' landed pages."""
        return page_records(self.pages(pages, endpoints), self.envelope)

    def changes(self, pages: DataFrame, table: str | SourceTable) -> DataFrame:
        """Return a table's valid records as typed rows, including all versions and duplicates."""
        table = self.table(table)
        return table.changes(self.records(pages, *table.endpoints))

    def read(
        self, pages: DataFrame, table: str | SourceTable, *columns: str
    ) -> DataFrame:
        """Compute the rows a sync would produce directly from the pages, optionally pruned to ``columns``."""
        table = self.table(table).narrowed(*columns) if columns else self.table(table)
        parent_dfs = {name: self.read(pages, name) for name in table.parents}
        if table.mode is Mode.SNAPSHOT:
            pages = self.newest_listing(pages, table.endpoint)
        return table.evaluate(self.records(pages, *table.endpoints), parent_dfs)

    def newest_listing(self, pages: DataFrame, endpoint: str) -> DataFrame:
        """Return the pages from an endpoint's latest sync run."""
        endpoint_pages = self.pages(pages, [endpoint])
        return endpoint_pages.filter(
            expr("sync_run") == endpoint_pages.selectExpr("max(sync_run)").scalar()
        )

    def newest_runs(self, pages: DataFrame, endpoints: Iterable[str]) -> dict[str, int]:
        """Return the latest sync run for each of the given endpoints that has pages."""
        return dict(
            aggregate(
                self.pages(pages, endpoints), ["endpoint"], {"run": "max(sync_run)"}
            ).collect()
        )

    def sync(
        self, landing: Landing, root: str | None, *tables: str | SourceTable, **options
    ) -> Sync:
        """Sync ``tables`` (all paginated ones by default) under ``root``. ``options`` are passed to :meth:`update`."""
        sync = Sync(landing.spark, root, self.with_parents(tables or self.tables))
        self.update(landing, sync, **options)
        return sync

    def update(
        self,
        landing: Landing,
        sync: Sync,
        after_batch: BatchHandler | None = None,
        run_by_run: bool = False,
        whole_listings_only: bool = False,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        """Apply the pages and files landed since the last call, and the latest listing for each snapshot table.

        :param whole_listings_only: raise :class:`IncompleteListingError` instead of applying a partial listing.
        """
        snapshot_tables = [
            table for table in sync.tables.values() if table.mode is Mode.SNAPSHOT
        ]
        streaming_endpoints = _get_endpoints(
            table for table in sync.tables.values() if table.mode is not Mode.SNAPSHOT
        )
        if snapshot_tables:
            self._load_listings(
                landing.read("api_pages"), sync, snapshot_tables, whole_listings_only
            )
        export_readers = {
            export.table.endpoint: export.read
            for export in self.exports
            if export.table.endpoint in streaming_endpoints
        }
        record_streams = [
            reader(
                landing.stream("export_files", batch_bytes).filter(
                    f"kind = {literal(kind)}"
                )
            )
            for kind, reader in export_readers.items()
        ]
        if paginated_endpoints := set(streaming_endpoints) - set(export_readers):
            record_streams.append(
                self.records(
                    landing.stream("api_pages", batch_bytes), *paginated_endpoints
                )
            )

        def run_post_batch_hooks(batch_df: DataFrame, label: str) -> None:
            if self.upkeep:
                self.upkeep(sync, batch_df, label)
            if after_batch:
                after_batch(batch_df, label)

        if record_streams:
            sync.follow(union_all(record_streams), run_post_batch_hooks, run_by_run)

    def _load_listings(
        self,
        pages: DataFrame,
        sync: Sync,
        tables: Sequence[SourceTable],
        require_complete: bool,
    ) -> None:
        latest_runs = self.newest_runs(pages, _get_endpoints(tables))
        latest_run_filter = " OR ".join(
            f"(endpoint = {literal(endpoint)} AND sync_run = {literal(run_id)})"
            for endpoint, run_id in latest_runs.items()
        )
        listing_pages = self.pages(pages, latest_runs).filter(
            latest_run_filter or "false"
        )
        if require_complete and (
            failed_page := aggregate_page_attempts(
                parse_pages(listing_pages), ["endpoint"]
            )
            .filter("NOT landed")
            .first()
        ):
            raise IncompleteListingError(
                f"request {failed_page.request_id} of {self.name} {failed_page.endpoint} lost a page"
            )
        sync.load_listings(page_records(listing_pages, self.envelope), latest_runs)


def _get_endpoints(tables: Iterable[SourceTable]) -> list[str]:
    return [endpoint for table in tables for endpoint in table.endpoints]
