"""Web analytics jobs over raw hits. Reports are stored as tables keyed by property, date and dimensions."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.jobs.support import STEPS, utc
from sluiceway.operators.reports import Report, get_preset_report, rolling_active_users
from sluiceway.operators.reshape import union_with_source
from sluiceway.operators.sessions import SESSION_INPUTS, deduplicate_hits, sessionize
from sluiceway.plans.backfill import MaterializedReport
from sluiceway.session import cached, run_concurrently, new_work_folder
from sluiceway.sources.landing import MAX_BATCH_BYTES, Landing, get_landing_version
from sluiceway.streaming.runner import drain, split_batches_by_arrival
from sluiceway.streaming.sessions import SessionTable
from sluiceway.tables import AppendOnceTable, KeyedTable

_BREAKDOWNS = (
    "device_breakdown",
    "tech_details",
    "demographic_details",
    "user_retention",
)
_VISITOR_METRICS = (
    "active_users",
    "new_users",
    "sessions",
    "engaged_sessions",
    "engagement_rate",
)


def web_traffic_by_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily active users, sessions and page views per country."""
    return _publish_report(
        spark, data_dir, out, get_preset_report("traffic_by_country")
    )


def web_user_acquisition(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily sessions, users, new users and engagement per session source and medium."""
    return _publish_report(spark, data_dir, out, get_preset_report("user_acquisition"))


def web_events_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily event counts and users per event name."""
    return _publish_report(spark, data_dir, out, get_preset_report("events_summary"))


def web_page_performance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily views, session duration and bounce rate per page."""
    return _publish_report(spark, data_dir, out, get_preset_report("page_performance"))


def web_landing_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily sessions, users, key events and revenue per landing page."""
    return _publish_report(
        spark, data_dir, out, get_preset_report("landing_page_performance")
    )


def web_item_purchases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily views, cart additions, purchases and revenue per item."""
    return _publish_report(
        spark, data_dir, out, get_preset_report("ecommerce_purchases")
    )


def web_promotions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily item views, item clicks and item revenue per promotion."""
    report_df = _publish_report(
        spark, data_dir, out, get_preset_report("promotions_performance")
    )
    return report_df.toDF(
        *(name.removesuffix("_in_promotion") for name in report_df.columns)
    )


def web_audiences(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily users, sessions and key events per audience. A hit may belong to several audiences."""
    return _publish_report(
        spark, data_dir, out, get_preset_report("audience_performance")
    )


def web_ad_channels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report daily key events, advertising cost and revenue per channel group."""
    return _publish_report(
        spark, data_dir, out, get_preset_report("advertising_channels")
    )


def web_custom_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a custom report of mobile and tablet traffic by country and browser, for groups with at least two users."""
    report = Report(
        dimensions=["country", "browser"],
        metrics=[
            "active_users",
            "sessions",
            "event_count",
            "page_views",
            "sessions_per_user",
            "views_per_session",
        ],
        dimension_filter="device_category IN ('mobile', 'tablet')",
        metric_filter="active_users >= 2",
    )
    return _publish_report(spark, data_dir, out, report)


def web_visitor_breakdowns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the device, technology, demographic and retention reports from a single sessionization pass."""
    reports = {
        name: get_preset_report(name, metrics=_VISITOR_METRICS) for name in _BREAKDOWNS
    }
    dims_by_report = {name: report.dimensions[1:] for name, report in reports.items()}
    all_dims = dict.fromkeys(
        dim for report_dims in dims_by_report.values() for dim in report_dims
    )
    hits = _read_sessionized_hits(
        spark, data_dir, *(name for name in all_dims if name != "visitor_type")
    )
    hits = hits.select(
        "property_id", "user_id", "ts", "session_no", "engaged", *all_dims
    )
    output_dir = out or new_work_folder(spark, "web-reports")

    def publish_breakdown(name: str) -> DataFrame:
        table = KeyedTable(spark, f"{output_dir}/{name}", reports[name].keys)
        table.replace(reports[name].summarize(hits))
        dim1, dim2, *_ = (*dims_by_report[name], "string(NULL)")
        return table.read().selectExpr(
            "property_id",
            "report_date",
            f"{dim1} AS dim1",
            f"{dim2} AS dim2",
            *_VISITOR_METRICS,
        )

    with cached(hits):
        report_dfs = run_concurrently(
            spark, (partial(publish_breakdown, name) for name in reports)
        )
    return union_with_source(dict(zip(reports, report_dfs)), "report")


def web_report_restate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run: datetime = utc("2025-03-25"),
) -> DataFrame:
    """Materialize a daily report as of ``first_run``, then refresh it incrementally with a three-day lookback.

    Later calls refresh the report again if new hits have landed, and are otherwise no-ops.
    """
    hits = Landing(spark, data_dir).read("web_hits")
    report = Report(
        ["report_date", "country"], ["active_users", "new_users", "event_count"]
    )
    materialized_report = MaterializedReport(
        spark, out or new_work_folder(spark, "web-report"), report, lookback_days=3
    )
    materialized_report.refresh(
        hits.filter(f"received_at < {literal(first_run)}"), "first"
    )
    materialized_report.refresh(hits, get_landing_version(hits))
    return materialized_report.read()


def web_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hit a session, landing page and visitor type (new or returning)."""
    session_cols = (
        "session_no",
        "hit_no",
        "session_start",
        "landing_page",
        "visitor_type",
    )
    return _read_sessionized_hits(spark, data_dir, "page_path").select(
        "hit_id", "property_id", "user_id", *session_cols
    )


def web_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain a session table from a hit stream. Late-arriving hits can extend or merge sessions."""
    sessions = SessionTable(spark, out or new_work_folder(spark, "web-sessions"))
    sessions.follow(Landing(spark, data_dir).stream("web_hits", batch_bytes), steps)
    return sessions.read()


def stream_append_dedup(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append a hit stream to a table, dropping duplicates from overlapping reads no matter how late they arrive."""
    # Duplicates share a timestamp, so each batch only checks the stored hits in its own time range.
    table = AppendOnceTable(
        spark, out or new_work_folder(spark, "web-hits"), ["ts", "hit_id"]
    )
    hits = Landing(spark, data_dir).stream("web_hits", batch_bytes)
    drain(
        hits,
        split_batches_by_arrival(table.append, "received_at", steps),
        f"{table.path}/_checkpoint",
    )
    return table.read().select(
        "hit_id", "property_id", "user_id", "ts", "event_name", "page_path", "revenue"
    )


def web_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users per property and date."""
    return rolling_active_users(Landing(spark, data_dir).read("web_hits"))


def _read_sessionized_hits(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return sessionize(
        deduplicate_hits(
            Landing(spark, data_dir).read("web_hits"), [*SESSION_INPUTS, *columns]
        )
    )


def _publish_report(
    spark: SparkSession, data_dir: str, out: str | None, report: Report
) -> DataFrame:
    table = KeyedTable(spark, out or new_work_folder(spark, "web-report"), report.keys)
    table.replace(report.run(Landing(spark, data_dir).read("web_hits")))
    return table.read()
