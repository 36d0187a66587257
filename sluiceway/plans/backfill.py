"""Time-sliced backfills and materialized reports that are refreshed over a lookback window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import literal, quote
from sluiceway.operators.incremental import read_since, time_slices
from sluiceway.operators.reports import Report
from sluiceway.operators.reshape import aggregate, union_all
from sluiceway.tables import AppendOnceTable, KeyedTable


class Backfill:
    """Copies rows into a table in time slices of the cursor column and records each completed slice in a ledger.

    Slices are start-exclusive and end-inclusive. All pending slices are copied in parallel in one job.
    Empty slices are also marked complete, so they never block the backfill.

    :param aggregations: aggregate expressions computed per slice and stored in the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        cursor: str,
        aggregations: Mapping[str, str],
    ):
        self.cursor = cursor
        self.figures = aggregations
        self.rows = AppendOnceTable(spark, f"{root}/rows", keys)
        self.ledger = KeyedTable(spark, f"{root}/slices", ["window_start"])

    def run(
        self, source: DataFrame, start: datetime, end: datetime, step: timedelta
    ) -> None:
        """Process the pending slices from ``start`` to ``end``. Rerunning or resuming adds no duplicates."""
        grid = TimeGrid(step, start)
        slice_start = (
            f"{grid.instant(grid.ceil(quote(self.cursor)) + ' - 1')} AS window_start"
        )
        pending_slices = time_slices(source.sparkSession, start, end, step)
        pending_rows = read_since(source, self.cursor, start, end).selectExpr(
            "*", slice_start
        )
        is_resuming = self.ledger.exists()
        if is_resuming:
            pending_slices = pending_slices.join(
                self.ledger.read(), ["window_start", "window_end"], "left_anti"
            )
            pending_rows = pending_rows.join(
                pending_slices, "window_start", "left_semi"
            )
        self.rows.append(pending_rows)

        stored_rows = read_since(self.rows.read(), self.cursor, start, end)
        # Each pending slice adds a placeholder row that is null except for its bounds. This preserves empty slices
        # without affecting the aggregates.
        aggregations = {"window_end": "max(window_end)", **self.figures}
        slice_stats = aggregate(
            union_all([stored_rows, pending_slices]), ["window_start"], aggregations
        )
        self.ledger.append(slice_stats.filter("window_end IS NOT NULL"))


class MaterializedReport:
    """A daily report stored as a table and refreshed incrementally by recomputing only the most recent days."""

    def __init__(
        self, spark: SparkSession, path: str, report: Report, lookback_days: int = 3
    ):
        if "report_date" not in report.dimensions:
            raise ValueError("only a report by report_date can be restated")
        self.report = report
        self.lookback = timedelta(days=lookback_days)
        self.table = KeyedTable(
            spark, path, report.keys, sort_by=["report_date", *report.keys]
        )

    def refresh(self, hits: DataFrame, run_id: str) -> None:
        """Overwrite all dates starting at the latest stored date minus the lookback. The first run is a full load.

        ``run_id`` identifies the input hits, and each ID is applied only once. Rows store the 1-based ``run_no`` of
        the run that wrote them. Recomputed dates that no longer have data are cleared.
        """
        applied_runs = [
            commit.label.split(".", 1)
            for commit in self.table.commits()
            if commit.label
        ]
        if any(applied_id == run_id for _, applied_id in applied_runs):
            return
        run_no = int(applied_runs[-1][0]) + 1 if applied_runs else 1
        label = f"{run_no}.{run_id}"
        last_date = (
            self.table.read().selectExpr("max(report_date)").first()[0]
            if self.table.exists()
            else None
        )
        since = last_date - self.lookback if last_date else self.report.since
        rows = (
            replace(self.report, since=since)
            .run(hits)
            .selectExpr("*", f"{literal(run_no)} AS run_no")
        )
        self.table.restate(
            rows, label, where=f"report_date >= {literal(since)}" if since else None
        )

    def read(self) -> DataFrame:
        return self.table.read()
