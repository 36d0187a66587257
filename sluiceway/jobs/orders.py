"""Jobs for the typed orders CDC feed: applying changes, incremental reads and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import is_finite, literal, micros
from sluiceway.jobs.support import PERIOD_END, PERIOD_START, STEPS, utc
from sluiceway.operators import audit
from sluiceway.operators.changes import (
    IS_DELETE,
    apply_changes,
    merge_outcomes,
    snapshots_on_grid,
)
from sluiceway.operators.incremental import read_next_batch, read_since
from sluiceway.operators.reshape import aggregate, union_with_source
from sluiceway.plans.backfill import Backfill
from sluiceway.plans.catalog import TableSpec
from sluiceway.plans.connection import (
    ingest_connection,
    ingest_sources,
    process_backlog,
)
from sluiceway.session import new_work_folder
from sluiceway.sources.connector import Connection
from sluiceway.sources.landing import (
    MAX_BATCH_BYTES,
    SCHEMAS,
    Landing,
    get_landing_version,
)
from sluiceway.sources.plain import DataFrameSource, RegisteredSource, annotate_schema
from sluiceway.sources.replay import ArrivalConnector, LandedFiles
from sluiceway.streaming.changes import stream_changes
from sluiceway.streaming.runner import catch_up, read_checkpoint_offsets
from sluiceway.tables import CurrentTable, HistoryTable, KeyedTable, Table

_CDC_OPTIONS = {
    "keys": ["order_id"],
    "sequence_by": "updated_at",
    "tie_break": ["change_id"],
}
_VALUE_COLUMNS = ("change_id", "user_id", "amount", "status")
_READ_COLUMNS = ("change_id", "order_id", "updated_at", "is_delete")

_STORED_CURSOR = utc("2025-03-20")
_AUDIT_CUT_OFF = utc("2025-03-24")


def stream_changes_latest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply the CDC stream, including deletes and late-arriving rows, to an SCD Type 1 table."""
    table = CurrentTable(spark, out or new_work_folder(spark, "orders"), **_CDC_OPTIONS)
    _stream_into(table, data_dir, steps, batch_bytes)
    return table.read().select("order_id", *_VALUE_COLUMNS, "updated_at")


def stream_changes_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply the CDC stream to an SCD Type 2 table, where late-arriving changes split closed versions."""
    table = HistoryTable(
        spark, out or new_work_folder(spark, "order-history"), **_CDC_OPTIONS
    )
    _stream_into(table, data_dir, steps, batch_bytes)
    return table.read().select("order_id", "valid_from", "valid_to", *_VALUE_COLUMNS)


def orders_rebuild_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current orders from the full feed in one batch, e.g. for an initial load or a repair."""
    return apply_changes(_read_changes(spark, data_dir), **_CDC_OPTIONS).select(
        "order_id", *_VALUE_COLUMNS, "updated_at"
    )


def orders_rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 order history from the full feed in one batch."""
    versions = apply_changes(_read_changes(spark, data_dir), scd=2, **_CDC_OPTIONS)
    return versions.select("order_id", "valid_from", "valid_to", *_VALUE_COLUMNS)


def custom_source_stream_read(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_starts: Sequence[datetime] = (utc("2025-03-16"), PERIOD_END),
    batch_days: int = 7,
) -> DataFrame:
    """Append the feed through a registered connector in bounded batches; each run reads up to its start time."""
    connection = _create_connection(
        spark, data_dir, batch_seconds=str(timedelta(days=batch_days).total_seconds())
    )
    table = Table(spark, out or new_work_folder(spark, "order-log"))
    checkpoint = f"{table.path}/_checkpoint"
    for run_start in run_starts:
        stream = connection.stream(
            "order_changes",
            *read_checkpoint_offsets(spark, checkpoint),
            until=run_start.isoformat(),
        )
        catch_up(stream, table.append, checkpoint)
    return table.read()


def custom_source_catch_up(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_start: datetime = utc("2025-04-08"),
    batch_days: int = 7,
) -> DataFrame:
    """Merge a connector's backlog into an SCD Type 1 table in bounded batches and return the progress log."""
    batch_options = {
        "until": run_start.isoformat(),
        "batch_seconds": str(timedelta(days=batch_days).total_seconds()),
    }
    connection = _create_connection(
        spark, data_dir, delete_flag="is_delete", **batch_options
    )
    orders = CurrentTable(
        spark, out or new_work_folder(spark, "orders"), **_CDC_OPTIONS
    )
    progress_log = process_backlog(
        connection, "order_changes", orders, required=["order_id", "updated_at"]
    )
    offsets = (
        f"timestamp(get_json_object({name}, '$.arrival')) AS {name}"
        for name in ("start_offset", "end_offset")
    )
    return progress_log.read().selectExpr(
        "batch_no", *offsets, "row_count", "rejected_rows", "live_rows AS live_orders"
    )


def ingest_spark_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest two SCD Type 2 tables in one call: orders from a Spark data source, responses from a streaming DataFrame."""
    landing = Landing(spark, data_dir)
    spark.dataSource.register(LandedFiles)
    schema_json = annotate_schema(
        SCHEMAS["order_changes"], ["change_id"], "updated_at", delete_flag="is_delete"
    ).json()
    sources = {
        "shop": RegisteredSource(
            spark,
            LandedFiles.name(),
            location=landing.path("order_changes"),
            columns=schema_json,
        ),
        "polls": DataFrameSource(landing.stream("poll_responses")),
    }
    scd2_spec = partial(TableSpec, scd_type="SCD_TYPE_2")
    response_options = {
        "keys": ["survey_id", "response_id"],
        "sequence_by": "date_modified",
        "tie_break": ["landing_id"],
    }
    specs = [
        scd2_spec(
            "orders",
            source_name="shop",
            keys=["order_id"],
            sequence_by="landed_at",
            tie_break=["change_id"],
        ),
        scd2_spec("responses", source_name="polls", **response_options),
    ]
    tables = ingest_sources(
        sources, specs, out or new_work_folder(spark, "spark-sources")
    )

    def read_history(name: str, *columns: str) -> DataFrame:
        df = tables[name].read().select(*columns, "valid_from", "valid_to")
        return df.toDF("row_id", "entity_id", "status", "valid_from", "valid_to")

    orders = read_history("orders", "change_id", "order_id", "status")
    responses = read_history(
        "responses", "landing_id", "response_id", "response_status"
    )
    return union_with_source({"orders": orders, "responses": responses}, "destination")


def custom_source_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_start: datetime = PERIOD_END,
) -> DataFrame:
    """Ingest the order history from a connector that provides table metadata and a separate tombstone stream."""
    root = out or new_work_folder(spark, "connection")
    table_options = {
        "keys": "order_id",
        "cursor": "updated_at",
        "delete_flag": "is_delete",
        "deletes_apart": "true",
    }
    connection = _create_connection(
        spark, data_dir, until=run_start.isoformat(), **table_options
    )
    spec = TableSpec(
        "order_changes", "order_history", scd_type="SCD_TYPE_2", tie_break=["change_id"]
    )
    history = ingest_connection(connection, [spec], root)["order_history"]
    return (
        history.read()
        .filter("order_id IS NOT NULL")
        .select("order_id", "valid_from", "valid_to", *_VALUE_COLUMNS)
    )


def merge_change_batch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_start: datetime = utc("2025-03-25"),
) -> DataFrame:
    """Merge changes landed since ``batch_start`` into a table built from earlier ones; return the action per order."""
    changes = _read_changes(spark, data_dir, "landed_at")
    is_before_batch = f"landed_at < {literal(batch_start)}"
    table = CurrentTable(spark, out or new_work_folder(spark, "orders"), **_CDC_OPTIONS)
    # Labels include the input version, so a rerun after new data lands merges again. The merge is idempotent.
    base_label, batch_label = (
        f"{prefix}.{micros(batch_start)}.{get_landing_version(changes)}"
        for prefix in ("before", "from")
    )
    table.merge(changes.filter(is_before_batch).drop("landed_at"), base_label)
    table.merge(
        changes.filter(f"NOT ({is_before_batch})").drop("landed_at"), batch_label
    )
    return merge_outcomes(
        table.written_by(base_label),
        table.written_by(batch_label),
        table.keys,
        table.order,
    ).selectExpr(
        "order_id",
        "action",
        "old.change_id AS old_change_id",
        "new.change_id AS new_change_id",
    )


def orders_daily_state(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the order count and total amount per status at the end of each day in a period."""
    daily_grid = TimeGrid(timedelta(days=1), start + timedelta(days=1))
    changes = _read_changes(spark, data_dir).drop("user_id")
    snapshots = snapshots_on_grid(changes, grid=daily_grid, end=end, **_CDC_OPTIONS)
    agg_exprs = {
        "order_count": "count(*)",
        "total_amount": f"sum(amount) FILTER (WHERE {is_finite('amount')})",
    }
    return aggregate(snapshots, ["as_of", "status"], agg_exprs)


def reconcile_source_target(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: datetime = _AUDIT_CUT_OFF,
) -> DataFrame:
    """Check whether the source's writes and deletes had reached the target as of ``cut_off``.

    Per-order results are written to ``orders`` and returned. Counts per outcome are written to ``outcomes``.
    """
    root = out or new_work_folder(spark, "reconciliation")
    results = Table(spark, f"{root}/orders")
    results.replace(_reconcile_orders(spark, data_dir, cut_off))
    Table(spark, f"{root}/outcomes").replace(audit.outcome_counts(results.read()))
    return results.read()


def reconcile_outcome_counts(
    spark: SparkSession, data_dir: str, cut_off: datetime = _AUDIT_CUT_OFF
) -> DataFrame:
    """Count the orders that were matched, mismatched, missing or not yet deleted as of ``cut_off``."""
    return audit.outcome_counts(_reconcile_orders(spark, data_dir, cut_off))


def incremental_read_lookback(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = _STORED_CURSOR,
    until: datetime = utc("2025-03-27"),
) -> DataFrame:
    """Read changes after a cursor with a five-minute lookback; label each with the strictest mode that includes it."""
    feed = Landing(spark, data_dir).read("order_changes")
    changes = read_since(
        feed, "updated_at", cursor, until, lookback=timedelta(minutes=5)
    )
    mode = f"""CASE WHEN updated_at > {literal(cursor)} THEN 'strict'
        WHEN updated_at = {literal(cursor)} THEN 'inclusive' ELSE 'lookback' END"""
    return (
        changes.select(*_READ_COLUMNS).distinct().selectExpr("*", f"{mode} AS read_by")
    )


def next_batch_with_ties(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = _STORED_CURSOR,
    size: int = 200,
) -> DataFrame:
    """Read the next batch of changes after a cursor, including all rows tied on the last ``updated_at``."""
    changes = (
        Landing(spark, data_dir).read("order_changes").select(*_READ_COLUMNS).distinct()
    )
    return read_next_batch(changes, "updated_at", cursor, size)


def backfill_hour_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Backfill a period in one-hour windows and return the ledger, including empty windows."""
    agg_exprs = {
        "change_count": "count(change_id)",
        "delete_count": "count_if(is_delete)",
        "order_count": "count(DISTINCT order_id)",
        "max_updated_at": "max(updated_at)",
    }
    feed = Landing(spark, data_dir).read("order_changes")
    backfill = Backfill(
        spark,
        out or new_work_folder(spark, "order-backfill"),
        ["change_id"],
        "updated_at",
        agg_exprs,
    )
    backfill.run(feed, start, end, timedelta(hours=1))
    return backfill.ledger.read()


def _read_changes(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    feed = Landing(spark, data_dir).read("order_changes").filter("order_id IS NOT NULL")
    return feed.selectExpr(
        "order_id",
        *_VALUE_COLUMNS,
        "updated_at",
        f"is_delete AS {IS_DELETE}",
        *extra_columns,
    )


def _create_connection(
    spark: SparkSession, data_dir: str, **options: str
) -> Connection:
    table = "order_changes"
    source_options = {
        "location": Landing(spark, data_dir).path(table),
        "offers": table,
        "columns": SCHEMAS[table],
    }
    return Connection(
        spark,
        "landed_arrivals",
        ArrivalConnector,
        arrival="landed_at",
        **source_options,
        **options,
    )


def _stream_into(
    table: KeyedTable, data_dir: str, steps: int, batch_bytes: int
) -> None:
    stream = Landing(table.spark, data_dir).stream("order_changes", batch_bytes)
    stream_changes(
        stream.withColumnRenamed("is_delete", IS_DELETE),
        table,
        ["order_id", "updated_at"],
        steps=steps,
    )


def _reconcile_orders(
    spark: SparkSession, data_dir: str, cut_off: datetime
) -> DataFrame:
    column_mapping = {"user_id": "user_id", "amount": "total", "status": "state"}
    changes = _read_changes(spark, data_dir, "landed_at").filter(
        f"updated_at <= {literal(cut_off)}"
    )
    source = apply_changes(changes.drop("landed_at"), **_CDC_OPTIONS)
    target = apply_changes(
        changes.filter(f"landed_at <= {literal(cut_off)}").drop("landed_at"),
        **_CDC_OPTIONS,
    )
    return audit.reconcile(
        source, target.withColumnsRenamed(column_mapping), ["order_id"], column_mapping
    ).selectExpr(
        "order_id",
        "outcome",
        "source.updated_at AS source_updated_at",
        "target.updated_at AS target_updated_at",
    )
