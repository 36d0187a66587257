"""Jobs for plant data: historian tables, the asset hierarchy and event frames."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid
from sluiceway.jobs.support import PERIOD_END, PERIOD_START
from sluiceway.operators import intervals, timeseries
from sluiceway.operators.changes import keep_last
from sluiceway.operators.hierarchy import root_paths
from sluiceway.operators.reshape import (
    aggregate,
    union_with_source,
    map_to_rows,
    estimate_partition_count,
    union_all,
)
from sluiceway.packs import historian
from sluiceway.session import new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.streaming.runner import drain
from sluiceway.tables import KeyedTable


def historian_readings_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream per-tag batches of recorded values into a flat append-only time series table."""
    readings = historian.SERVICE.sync(Landing(spark, data_dir), out, "timeseries").read(
        "timeseries"
    )
    quality_flags = ("good", "questionable", "substituted", "annotated")
    return readings.selectExpr(
        "_landing_id AS page_id",
        "tag_webid",
        "timestamp AS ts",
        "value",
        *quality_flags,
        "units",
    )


def historian_hierarchy_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot nested asset trees of any depth as a flat table with parent and depth columns."""
    elements = historian.SERVICE.sync(Landing(spark, data_dir), out, "hierarchy").read(
        "hierarchy"
    )
    return elements.select(
        "element_webid",
        "parent_webid",
        "depth",
        "name",
        "template_name",
        "category_names",
    )


def historian_frames_sync(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Upsert each event frame's latest state and return the frames that overlap the last 30 days.

    The time filter runs after the upsert, so a stale open-ended version never causes a frame to match.
    """
    stream = Landing(spark, data_dir).stream("event_frames")
    table = KeyedTable(
        spark,
        out or new_work_folder(spark, "event-frames"),
        ["frame_webid"],
        order=["ingested_at"],
    )
    drain(stream, table.merge, f"{table.path}/_checkpoint")
    recent_frames = intervals.filter_overlapping(
        table.read(), now - timedelta(days=30), now
    )
    return recent_frames.select(
        "frame_webid",
        "name",
        "template_name",
        "start_time",
        "end_time",
        "primary_webid",
    )


def historian_maps_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode point link maps and free-form table rows into key-value rows."""
    pages = Landing(spark, data_dir).read("api_pages")
    links = map_to_rows(
        historian.SERVICE.read(pages, "points", "links"), "links", ["webid"]
    )
    table_rows = historian.SERVICE.read(pages, "table_rows")
    cells = map_to_rows(
        table_rows, "columns", ["table_webid AS webid", "row_index"], null_as=""
    )
    return union_with_source({"table_row": cells, "point": links}, "entity_type")


def point_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor points by type and engineering units."""
    pages = Landing(spark, data_dir).read("api_pages")
    return historian.count_point_types(
        historian.SERVICE.read(pages, "points", "descriptor", "engineering_units")
    )


def asset_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a parent-child hierarchy of any depth into each asset's depth, root and path of names."""
    elements = Landing(spark, data_dir).read("asset_elements")
    return root_paths(
        elements, "element_webid", "parent_webid", "coalesce(name, '')"
    ).selectExpr(
        "node AS element_webid",
        "coalesce(parent, '') AS parent_webid",
        "size(path) - 1L AS depth",
        "root AS root_webid",
        "path AS path_names",
    )


def asset_subtree_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sensor coverage and quality through the hierarchy, counting each tag once per subtree."""
    landing = Landing(spark, data_dir)
    elements = landing.read("asset_elements")
    paths = root_paths(elements, "element_webid", "parent_webid", "element_webid")
    subtree_members = paths.join(
        elements.selectExpr("element_webid AS node", "tag_webids"), "node"
    ).selectExpr("explode(path) AS element_webid", "tag_webids")
    tag_stats = aggregate(
        _load_readings(landing),
        ["tag_webid"],
        {
            "reading_count": "count(*)",
            "usable_count": f"count_if({timeseries.IS_USABLE})",
            "last_ts": f"max(ts) FILTER (WHERE {timeseries.IS_USABLE})",
        },
    )
    tags = subtree_members.selectExpr(
        "element_webid", "explode(array_compact(tag_webids)) AS tag_webid"
    ).distinct()
    rollup_inputs = [
        paths.selectExpr("explode(path) AS element_webid", "1L AS element_count"),
        tags.join(tag_stats, "tag_webid", "left").selectExpr("*", "1L AS tag_count"),
    ]
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("element_count", "tag_count", "reading_count", "usable_count")
    }
    return aggregate(
        union_all(rollup_inputs),
        ["element_webid"],
        {**count_exprs, "last_ts": "max(last_ts)"},
    )


def frame_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary and referenced assets of each event frame."""
    frames = _load_latest_frames(
        Landing(spark, data_dir),
        "start_time",
        "end_time",
        "primary_webid",
        "referenced_webids",
    )
    element_ids = (
        "array_union(array(primary_webid), coalesce(referenced_webids, array()))"
    )
    pairs = frames.selectExpr("*", f"explode({element_ids}) AS element_webid").filter(
        "element_webid <> ''"
    )
    relationship_expr = "IF(element_webid = primary_webid, 'primary', 'referenced') AS relationship_type"
    return pairs.selectExpr(
        "frame_webid", "element_webid", relationship_expr, "start_time", "end_time"
    )


def frames_overlap_shifts(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Match event frames, including open-ended ones, to each eight-hour shift they overlap in a period."""
    frames = _load_latest_frames(
        Landing(spark, data_dir), "template_name", "start_time", "end_time"
    )
    shift_grid = TimeGrid(timedelta(hours=8), start)
    overlaps = intervals.explode_periods(frames, shift_grid, shift_grid.steps_to(end))
    return overlaps.selectExpr(
        "frame_webid", "period_start AS shift_start", "template_name", "overlap_seconds"
    )


def frame_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings per event frame (batch, alarm or downtime) for each sensor on its primary asset."""
    landing = Landing(spark, data_dir)
    readings = landing.read("sensor_readings")
    bin_widths = intervals.choose_cell_widths(readings, "tag_webid")
    num_partitions = estimate_partition_count(readings)
    points = timeseries.filter_usable(
        timeseries.deduplicate_readings(readings, num_partitions)
    )
    return intervals.summarize_within(
        _load_frame_sensors(landing),
        points,
        "tag_webid",
        ["frame_webid"],
        bin_widths,
        num_partitions,
    )


def sensor_recorded_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest reading of each sensor on a frame's primary asset as of the frame's start time."""
    landing = Landing(spark, data_dir)
    query_times = _load_frame_sensors(landing).selectExpr(
        "frame_webid", "tag_webid", "start_time AS query_time"
    )
    readings = _load_readings(landing).select("tag_webid", "ts", "value", "good")
    return timeseries.get_readings_as_of(query_times, readings)


def _load_readings(landing: Landing) -> DataFrame:
    readings = landing.read("sensor_readings")
    return timeseries.deduplicate_readings(readings, estimate_partition_count(readings))


def _load_latest_frames(landing: Landing, *columns: str) -> DataFrame:
    frames = landing.read("event_frames").select("frame_webid", "ingested_at", *columns)
    return keep_last(frames, ["frame_webid"], ["ingested_at"])


def _load_frame_sensors(landing: Landing) -> DataFrame:
    """Return one row per started frame and distinct tag of its primary asset."""
    tags = landing.read("asset_elements").selectExpr(
        "element_webid AS primary_webid", "tag_webids"
    )
    frames = _load_latest_frames(
        landing, "start_time", "end_time", "primary_webid"
    ).filter("start_time IS NOT NULL")
    return frames.join(tags, "primary_webid").selectExpr(
        "frame_webid",
        "explode(array_distinct(array_compact(tag_webids))) AS tag_webid",
        "start_time",
        "end_time",
    )
