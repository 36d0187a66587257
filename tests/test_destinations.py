"""Tests for named destinations, spec overrides on each table type, and per-batch scan cost on long histories."""

import pytest

from sluiceway.packs import SERVICES
from sluiceway.plans.catalog import TableSpec
from sluiceway.plans.connection import ingest_sources
from sluiceway.plans.ingest import ingest_services
from sluiceway.sources.plain import DataFrameSource, annotate_schema
from sluiceway.streaming.sensors import TimeWeightedSummary
from sluiceway.tables import AppendOnceTable, HistoryTable, Table, view_name
from tests.support import frame, sorted_tuples


def test_destination_views_reflect_latest_sync(spark, out):
    schema = annotate_schema(
        "id int, at int, gone boolean", ["id"], "at", delete_flag="gone"
    )
    specs = [
        TableSpec("t", "stock", "spark_catalog", "depot"),
        TableSpec("t", "stock_history", scd_type="SCD_TYPE_2"),
    ]
    for rows in (
        [(1, 1, False), (2, 1, False), (None, 1, False)],
        [(1, 2, True), (2, 3, False)],
    ):
        tables = ingest_sources(
            {None: DataFrameSource(frame(spark, schema, rows))}, specs, out
        )
    assert sorted_tuples(spark.sql("SELECT * FROM spark_catalog.depot.stock")) == [
        (2, 3)
    ]
    assert sorted_tuples(
        spark.newSession().table("stock_history"), "id", "valid_to"
    ) == [(1, 2), (2, None), (2, 3)]
    assert sorted_tuples(spark.table("stock_history")) == sorted_tuples(
        tables["stock_history"].read()
    )


def test_view_names_differ_for_different_destinations():
    assert [view_name(name) for name in ("orders", "main.shop.orders")] == [
        "orders",
        "main_shop.orders",
    ]
    assert len({view_name(name) for name in ("a-b", "a_b", "a b", "a.b")}) == 4


def test_overrides_apply_to_tables_with_deletes_and_derived_tables(spark, landing, out):
    specs = [
        TableSpec(
            "messages",
            "kept_mail",
            keys=["id"],
            sequence_by="historyId",
            source_name="mail",
        ),
        TableSpec(
            "threads", "thread_history", scd_type="SCD_TYPE_2", source_name="mail"
        ),
        TableSpec("report", source_name="web_report"),
        TableSpec("anything", source_name="nowhere"),
    ]
    landing.land_page(
        "mail",
        "messages",
        [{"id": name, "threadId": "t", "historyId": "1"} for name in "ab"],
    )
    ingest_services(landing, SERVICES, out, specs)
    landing.land_page(
        "mail",
        "history",
        {"history": [{"id": "2", "messagesDeleted": [{"message": {"id": "a"}}]}]},
    )
    problems = [
        destination.problem
        for destination in ingest_services(landing, SERVICES, out, specs)
    ]
    assert problems == [None, None, "unknown_table", "unknown_table"]
    assert sorted_tuples(spark.table("kept_mail"), "id") == [("b",)]
    assert sorted_tuples(
        spark.table("thread_history"), "message_count", "valid_to IS NULL"
    ) == [(1, True), (2, False)]


def count_scanned_rows(plan):
    """Return the total number of rows output by the file scans in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        return plan.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_scanned_rows(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    return sum(
        count_scanned_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


WRITERS = {
    "history": lambda spark, path: HistoryTable(
        spark, path, ["tag_webid"], "ts", ["value"]
    ).merge,
    "append once": lambda spark, path: AppendOnceTable(
        spark, path, ["ts", "value"]
    ).append,
    "hourly totals": lambda spark, path: TimeWeightedSummary(spark, path).apply,
}


@pytest.mark.parametrize("kind", WRITERS)
def test_batch_scan_size_grows_sublinearly_with_history(
    spark, tmp_path, monkeypatch, kind
):
    def make_readings(start, end):
        columns = [
            "string(id % 2) AS tag_webid",
            "timestamp_seconds(id * 1800) AS ts",
            "double(id) AS value",
        ]
        return spark.range(start, end).selectExpr(
            *columns, "true AS good", "ts AS ingested_at"
        )

    def measure_scan_size(history_size):
        write = WRITERS[kind](spark, str(tmp_path / str(history_size)))
        scan_counts = []
        write(make_readings(0, history_size), "history")

        def record_scan_count(_table, df, *_):
            df.collect()
            scan_counts.append(
                count_scanned_rows(df._jdf.queryExecution().executedPlan())
            )

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", record_scan_count)
            write(make_readings(history_size - 50, history_size + 1000), "batch")
        return sum(scan_counts)

    assert 0 < measure_scan_size(2_000_000) < 2 * measure_scan_size(200_000)


def test_reading_latest_rows_of_sorted_commit_scans_one_page_regardless_of_size(
    spark, tmp_path
):
    def measure_scan_size(row_count):
        table = Table(spark, str(tmp_path / str(row_count)), sort_by=["until"])
        table.append(spark.range(row_count).selectExpr("IF(id < 5, NULL, id) AS until"))
        latest_df = table.read().filter(f"until IS NULL OR until >= {row_count - 50}")
        assert len(latest_df.collect()) == 55
        return count_scanned_rows(latest_df._jdf.queryExecution().executedPlan())

    assert 0 < measure_scan_size(100_000) == measure_scan_size(130_000) <= 4_000
