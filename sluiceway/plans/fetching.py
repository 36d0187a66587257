"""The incremental fetch loop: build requests from stored cursors, fetch, land, sync, then advance the cursors.

Each step of a run persists its pages under a label before they are read. An interrupted run can be retried, and calls
the service only for the steps that were not persisted. Cursors (delta links or watermarks) are committed last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.operators.conform import as_schema
from sluiceway.operators.incremental import advance_watermarks
from sluiceway.operators.relations import enrich
from sluiceway.operators.reshape import aggregate, union_all, with_columns
from sluiceway.plans.service import Service
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import SourceTable
from sluiceway.session import empty_frame, run_concurrently
from sluiceway.sources.landing import SCHEMAS
from sluiceway.sources.pages import aggregate_page_attempts, page_records, parse_pages
from sluiceway.sources.paging import Fetch, to_api_pages, paginate_requests
from sluiceway.sources.records import RECORD, to_quarantine_rows
from sluiceway.sources.requests import build_child_requests, apply_watermarks
from sluiceway.tables import KeyedTable, Table

BulkFetch = Callable[[DataFrame, int], DataFrame]
"""Executes a sync run's requests and returns the pages, including failed ones, in the ``api_pages`` schema."""

_RECORD_PATH_EXPR = f"concat_ws('/', _scope, {RECORD['id'].text()})"
_HAS_ID = f"_problem IS NULL AND {RECORD['id'].text()} IS NOT NULL"
_MISSING_ID_REASON = "coalesce(_problem, 'missing id')"
_WATERMARK_SCHEMA = "endpoint string, parent_path string, new_mark timestamp"


def make_bulk_fetch(fetch: Fetch, source_name: str, tasks: int = 16) -> BulkFetch:
    """Wrap ``fetch`` as a bulk fetch with at most ``tasks`` concurrent requests. Later runs get higher page ids."""

    def bulk_fetch(requests: DataFrame, run_id: int) -> DataFrame:
        # Spark reserves a range of 2 ** 33 row ids for each partition.
        return to_api_pages(
            paginate_requests(requests.repartition(tasks), fetch),
            source_name,
            run_id,
            run_id * tasks << 33,
        )

    return bulk_fetch


class FetchLoop:
    """Base fetch loop that holds one service's landed ``pages`` and table ``sync`` under a shared root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        service: Service,
        tables: Sequence[SourceTable],
        fetch: BulkFetch,
    ):
        self.spark = spark
        self.service = service
        self.fetch = fetch
        self.sync = Sync(spark, root, tables)
        self.pages = Table(spark, f"{self.sync.root}/_pages")

    def land(self, requests: DataFrame, run_id: int, step: str) -> DataFrame:
        """Fetch and persist the pages for ``requests`` once per run and step, and return them."""
        label = f"run-{run_id}.{step}"
        if not self.pages.has(label):
            self.pages.append(
                self.fetch(requests, run_id).select(
                    *as_schema(SCHEMAS["api_pages"]).names
                ),
                label,
            )
        return self.pages.written_by(label)

    def records(self, *pages: DataFrame) -> DataFrame:
        return page_records(union_all(pages), self.service.envelope)


class DeltaTokenFetchLoop(FetchLoop):
    """Fetches each listed scope's changes from its stored delta link, then the children of the changed records.

    ``reads`` logs one row per run and scope, and ``links`` stores the delta link that the next run resumes from.

    :param listings: endpoints in parent-to-child order, each requested per parent record. The last lists the scopes.
    :param link: SQL expression that extracts the delta link from a page's parsed ``_body``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        service: Service,
        listings: Sequence[str],
        changes: SourceTable,
        children: SourceTable,
        link: str,
        fetch: BulkFetch,
    ):
        super().__init__(spark, root, service, [changes, children], fetch)
        self.listings = listings
        self.changes = changes
        self.children = children
        self.link = link
        self.reads = Table(spark, f"{self.sync.root}/_reads")
        self.links = KeyedTable(spark, f"{self.sync.root}/_links", ["parent_path"])

    def run(self, run_id: int) -> None:
        """Execute a run idempotently. A scope with no delta link is read in full; a failed read keeps its old link."""
        label = f"run-{run_id}"
        if self.links.has(label):
            return
        scopes, listing_pages = self._listed(run_id)
        requests = self._with_links(
            build_child_requests(scopes, self.changes.endpoint, ["path"], run_id)
        )
        pages = self.land(requests, run_id, "changes")
        changed_df = self.records(pages).filter(
            f"{_HAS_ID} AND NOT {self.changes.delete_when}"
        )
        changed_df = changed_df.selectExpr(
            "_scope AS parent_path", f"{_RECORD_PATH_EXPR} AS path"
        ).distinct()
        child_pages = self.land(
            build_child_requests(changed_df, self.children.endpoint, ["path"], run_id),
            run_id,
            "children",
        )

        def apply_changes() -> None:
            self.sync.apply(self.records(pages, child_pages), label)
            listing_records = with_columns(
                self.records(*listing_pages),
                {"_problem": f"IF({_HAS_ID}, NULL, {_MISSING_ID_REASON})"},
            )
            rejected_df = to_quarantine_rows(
                listing_records.filter("_problem IS NOT NULL"), "listings"
            )
            self.sync.quarantine.append(rejected_df, f"{label}.listed")

        summary_df = self._read(requests, pages, changed_df, child_pages).selectExpr(
            f"{literal(run_id)} AS sync_run", "*"
        )
        run_concurrently(
            self.spark, [apply_changes, lambda: self.reads.append(summary_df, label)]
        )
        self.links.append(
            self.reads.written_by(label).select("parent_path", "link", "link_run"),
            label,
        )

    def _listed(self, run_id: int) -> tuple[DataFrame, list[DataFrame]]:
        """Traverse the listing endpoints and return each scope's ``path`` along with the fetched listing pages."""
        root_request_exprs = (
            f"{literal(run_id)} AS request_id",
            f"{literal(self.listings[0])} AS endpoint",
            "string(NULL) AS parent_path",
        )
        parents_df = self.spark.sql(f"SELECT {', '.join(root_request_exprs)}")
        listing_pages = []
        for endpoint in self.listings:
            requests = (
                build_child_requests(parents_df, endpoint, ["path"], run_id)
                if listing_pages
                else parents_df
            )
            listing_pages.append(
                self.land(requests, run_id, f"listing{len(listing_pages)}")
            )
            parents_df = (
                self.records(listing_pages[-1])
                .filter(_HAS_ID)
                .selectExpr(f"{_RECORD_PATH_EXPR} AS path")
            )
        return parents_df, listing_pages

    def _with_links(self, requests: DataFrame) -> DataFrame:
        """Add each request's stored ``link`` and the ``link_run`` in which that link was fetched."""
        if self.links.exists():
            return requests.join(self.links.read(), "parent_path", "left")
        return requests.selectExpr(
            "*", "string(NULL) AS link", "bigint(NULL) AS link_run"
        )

    def _read(
        self,
        requests: DataFrame,
        pages: DataFrame,
        changed_df: DataFrame,
        child_pages: DataFrame,
    ) -> DataFrame:
        latest_link_expr = f"max(struct(page_id, {self.link} AS link, sync_run)) FILTER (WHERE {self.link} IS NOT NULL)"
        id_expr = RECORD["id"].text()
        input_dfs = [
            requests.selectExpr("parent_path", "link", "link_run"),
            aggregate_page_attempts(
                parse_pages(pages), ["parent_path"], {"newest": latest_link_expr}
            ),
            self.records(pages)
            .selectExpr("_scope AS parent_path", f"{id_expr} AS change_id")
            .distinct(),
            enrich(
                self.records(child_pages),
                changed_df,
                {"_scope": "path"},
                {"parent_path": "parent_path"},
            )
            .selectExpr("parent_path", f"{id_expr} AS child_id")
            .distinct(),
        ]
        has_failed_pages = "count_if(NOT landed) > 0"
        aggregations = {
            "read_kind": "IF(max(link) IS NULL, 'full', 'delta')",
            "broken": has_failed_pages,
            "link": f"coalesce(IF({has_failed_pages}, NULL, max(newest).link), max(link))",
            "link_run": f"coalesce(IF({has_failed_pages}, NULL, max(newest).sync_run), max(link_run))",
            "change_count": "count(change_id)",
            "child_count": "count(child_id)",
        }
        return aggregate(union_all(input_dfs), ["parent_path"], aggregations)


class WatermarkFetchLoop(FetchLoop):
    """Fetches each scope's changes since its watermark minus a lookback, then the children of the changed records.

    ``fetched`` logs the keys fetched by each run, and ``marks`` stores each scope's watermark as ``new_mark``.

    :param changes: a table whose first key is the scope and whose cursor drives the watermarks.
    :param child_path: the columns that identify a changed row in requests for its children.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        service: Service,
        changes: SourceTable,
        children: SourceTable,
        child_path: Sequence[str],
        lookback: timedelta,
        fetch: BulkFetch,
    ):
        super().__init__(spark, root, service, [changes, children], fetch)
        self.changes = changes
        self.children = children
        self.child_path = child_path
        self.lookback = lookback
        self.fetched = Table(spark, f"{self.sync.root}/_fetched")
        self.marks = KeyedTable(
            spark, f"{self.sync.root}/_marks", ["endpoint", "parent_path"]
        )

    def run(self, run_id: int, run_start: datetime, scopes: DataFrame) -> None:
        """Execute a run idempotently for each ``parent_path`` in ``scopes``. A failed read keeps its old watermark."""
        label = f"run-{run_id}"
        if self.marks.has(label):
            return
        watermarks = (
            self.marks.read()
            if self.marks.exists()
            else empty_frame(self.spark, _WATERMARK_SCHEMA)
        )
        requests = build_child_requests(
            scopes, self.changes.endpoint, ["parent_path"], run_id
        )
        pages = self.land(
            apply_watermarks(requests, watermarks, None, self.lookback),
            run_id,
            "changes",
        )
        changes_df = self.changes.narrowed(*self.child_path).changes(
            self.records(pages)
        )
        self.fetched.append(
            changes_df.selectExpr(f"{literal(run_id)} AS sync_run", "*"), label
        )
        fetched_df = self.fetched.written_by(label)
        child_pages = self.land(
            build_child_requests(
                fetched_df, self.children.endpoint, self.child_path, run_id
            ),
            run_id,
            "children",
        )
        self.sync.apply(self.records(pages, child_pages), label)

        input_dfs = [
            watermarks.selectExpr("parent_path", "new_mark"),
            fetched_df.selectExpr(
                f"{self.changes.keys[0]} AS parent_path",
                f"{self.changes.cursor} AS cursor",
            ),
            aggregate_page_attempts(parse_pages(pages), ["parent_path"]),
        ]
        aggregations = {
            "previous_mark": "max(new_mark)",
            "run_max": "max(cursor)",
            "failed": "count_if(NOT landed) > 0",
        }
        summary_df = aggregate(
            union_all(input_dfs),
            [f"{literal(self.changes.endpoint)} AS endpoint", "parent_path"],
            aggregations,
        )
        self.marks.append(
            advance_watermarks(
                summary_df.filter("run_max IS NOT NULL"), run_start
            ).select(watermarks.columns),
            label,
        )
