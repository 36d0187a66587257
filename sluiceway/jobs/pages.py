"""Jobs for the landed API pages of all services: record counts, pagination, cursors, deletes and directories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.json import Json
from sluiceway.functions.sql import alias_exprs, literal, quote, transform
from sluiceway.jobs.support import utc
from sluiceway.operators.changes import IS_DELETE
from sluiceway.operators.incremental import advance_watermarks
from sluiceway.operators.reshape import aggregate, union_with_source, union_all
from sluiceway.packs import SERVICES, chat, code, crm, historian, mail, salesdesk
from sluiceway.packs.directories import sync_directories
from sluiceway.plans.catalog import TableSpec
from sluiceway.plans.ingest import ingest_services, summarize
from sluiceway.session import new_work_folder
from sluiceway.sources import paging
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import count_records, aggregate_page_attempts, parse_pages
from sluiceway.sources.records import RECORD
from sluiceway.sources.replay import make_replay_fetch
from sluiceway.tables import KeyedTable, Table

# Maps (source, entity) to the table that provides its tombstones.
_DELETE_SIGNALS = {
    ("crm", "deals"): crm.SERVICE.table("deals").deletes,
    ("crm", "contacts"): crm.SERVICE.table("contacts").deletes,
    ("salesdesk", "Leads"): salesdesk.deleted_records_table("Leads"),
    ("chat", "messages"): chat.SERVICE.table("messages"),
    ("chat", "replies"): chat.SERVICE.table("replies"),
    ("mail", "messages"): mail.MESSAGES.deletes,
}


def ingest_configured_services(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync all configured service tables with the caller's overrides; return row counts or failure reasons."""
    return summarize(
        spark,
        ingest_services(
            Landing(spark, data_dir),
            SERVICES,
            out or new_work_folder(spark, "services"),
        ),
    )


def ingest_across_connectors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync paginated, derived, report and export tables in one call and return their current row counts."""
    report_options = {
        "dimensions": "date, city, deviceCategory",
        "metrics": "sessions:TYPE_INTEGER, loadTime:TYPE_MILLISECONDS, engagementRate, totalRevenue",
    }
    specs = [
        TableSpec("Practitioner", "practitioners", source_name="clinical"),
        TableSpec("events", source_name="product"),
        TableSpec("installs", source_name="attribution"),
        TableSpec("report", options=report_options, source_name="web_report"),
        TableSpec("survey_responses", "responses", source_name="survey"),
        TableSpec("threads", source_name="mail"),
    ]
    destinations = ingest_services(
        Landing(spark, data_dir),
        SERVICES,
        out or new_work_folder(spark, "services"),
        specs,
    )
    return summarize(spark, destinations).select("destination", "current_rows")


def landed_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's response envelope and count pages and records per source, endpoint and run."""
    envelopes = {name: service.envelope for name, service in SERVICES.items()}
    return count_records(Landing(spark, data_dir).read("api_pages"), envelopes)


def page_chain_drain(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay pagination for every landed request, write the fetched pages and return each request's outcome."""
    pages = Landing(spark, data_dir).read("api_pages")
    root = out or new_work_folder(spark, "drained")
    num_partitions = spark.sparkContext.defaultParallelism
    requests = (
        pages.select("request_id")
        .distinct()
        .repartitionByRange(num_partitions, "request_id")
    )
    steps = Table(spark, f"{root}/steps")
    sorted_requests = requests.sortWithinPartitions("request_id")
    steps.replace(
        paging.paginate_requests(
            sorted_requests, make_replay_fetch(pages), failure=LookupError
        )
    )
    fetched_pages = paging.get_fetched_pages(steps.read()).drop("body")
    Table(spark, f"{root}/pages").replace(
        fetched_pages.join(pages.select("page_id", "body"), "page_id")
    )
    return paging.get_request_outcomes(steps.read()).select(
        "request_id", "outcome", "page_count", "last_page_id", "resume_token"
    )


def high_water_marks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_start: datetime = utc("2025-03-31"),
) -> DataFrame:
    """Store each repository's next watermark, capped at ``run_start``. A failed read does not advance it."""
    pages = code.SERVICE.pages(
        Landing(spark, data_dir).read("api_pages"), ["issues", "pulls", "comments"]
    )
    keys = ["endpoint", "parent_path"]
    update_times = transform(
        code.SERVICE.envelope.records,
        lambda record: Json(record)["updated_at"].timestamp(),
    )
    attempts = aggregate_page_attempts(
        parse_pages(pages),
        [*keys, "sync_run"],
        {"newest": f"max(array_max({update_times}))"},
    )
    agg_exprs = {
        "previous_mark": "max(newest) FILTER (WHERE sync_run < current_run)",
        "run_max": "max(newest) FILTER (WHERE sync_run = current_run)",
        "failed": "bool_or(sync_run = current_run AND NOT landed)",
    }
    read_stats = aggregate(
        attempts.withColumn("current_run", pages.selectExpr("max(sync_run)").scalar()),
        keys,
        agg_exprs,
    )
    watermarks = KeyedTable(
        spark, out or new_work_folder(spark, "high-water-marks"), keys
    )
    watermarks.append(advance_watermarks(read_stats, cap=run_start))
    return watermarks.read()


def tombstones_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the delete signals of four services into a single tombstone feed."""
    pages = Landing(spark, data_dir).read("api_pages")
    delete_feeds = []
    for (source, entity), table in _DELETE_SIGNALS.items():
        tombstones = SERVICES[source].changes(pages, table.narrowed()).filter(IS_DELETE)
        cursor_alias = "history_id" if source == "mail" else "deleted_at"
        columns = {
            "source_name": literal(source),
            "entity": literal(entity),
            "id": "id",
            cursor_alias: quote(table.cursor),
        }
        delete_feeds.append(tombstones.selectExpr(*alias_exprs(columns)))
    agg_exprs = {name: f"max({name})" for name in ("deleted_at", "history_id")}
    return aggregate(
        union_all(delete_feeds), ["source_name", "entity", "id"], agg_exprs
    )


def filtered_source_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each source with its filter applied: open issues, inbox messages, and points named like ``te-*``."""
    pages = Landing(spark, data_dir).read("api_pages")
    source_filters = (
        (code.SERVICE, "issues", "id", f"{RECORD['state'].text()} = 'open'"),
        (
            mail.SERVICE,
            "messages",
            "id",
            f"array_contains({RECORD['labelIds'].texts()}, 'INBOX')",
        ),
        (historian.SERVICE, "points", "WebId", f"{RECORD['Name'].text()} ILIKE 'te-%'"),
    )
    matches = {}
    for service, endpoint, key, predicate in source_filters:
        records = service.records(pages, endpoint).filter(predicate)
        matches[service.name] = records.selectExpr(
            f"{RECORD[key].text()} AS id", "_landing_id"
        )
    agg_exprs = {"match_count": "count(*)", "last_page_id": "max(_landing_id)"}
    return aggregate(
        union_with_source(matches, "source_name").filter("id <> ''"),
        ["source_name", "id"],
        agg_exprs,
    )


def connector_directory_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the services' directory tables, such as users, groups, repositories, labels, templates and units."""
    return sync_directories(
        Landing(spark, data_dir), out or new_work_folder(spark, "directories"), SERVICES
    )
