"""Sensor time series: lookups, resampling and time-weighted summaries.

Readings have ``tag_webid``, ``ts`` and ``value``. A tag's *curve* is the linear interpolation of its usable
readings, across gaps of any length. All operators work on curve segments or on aggregates, so no single
task has to hold all of a tag's readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.grid import TimeGrid, seconds_between
from sluiceway.functions.sql import alias_exprs, is_finite, literal, micros, struct
from sluiceway.operators.ordered import (
    ROWS_THROUGH_CURRENT,
    TIME_BLOCK,
    as_of_join,
    over,
    time_block,
    with_neighbours,
    with_running_total,
)
from sluiceway.operators.reshape import aggregate, explode_range

TAG_COLUMN = "tag_webid"
IS_USABLE = f"(good AND {is_finite('value')})"

EVENT_WEIGHTED_AGGREGATES = {
    "reading_count": "count(value)",
    "total": "sum(value)",
    "average": "avg(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}
BOUNDARY_AGGREGATES = {
    "first_ts": "min(ts)",
    "first_value": "min_by(value, ts)",
    "last_ts": "max(ts)",
    "last_value": "max_by(value, ts)",
}

_BLOCK = time_block([TAG_COLUMN], "ts")

# Endpoint columns of the segments that end and start at a point.
_INCOMING_SEGMENT = ("previous_ts", "previous_value", "ts", "value")
_OUTGOING_SEGMENT = ("ts", "value", "next_ts", "next_value")


def deduplicate_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Keep the latest reading by ``ingested_at`` per tag and timestamp, since later ingests are corrections.

    :param tasks: repartition by tag and hour into this many partitions; see ``reshape.estimate_partition_count``.
        Segments and buckets are then computed in the same partitions, without shuffling the readings again.
    """
    value_columns = [
        name
        for name in readings.columns
        if name not in (TAG_COLUMN, "ts", "ingested_at")
    ]
    latest_exprs = {name: f"max_by({name}, ingested_at)" for name in value_columns}
    if tasks is None:
        return aggregate(readings, [TAG_COLUMN, "ts"], latest_exprs)
    repartitioned = readings.repartition(tasks, F.expr(_BLOCK))
    return aggregate(
        repartitioned, [TAG_COLUMN, "ts", f"{_BLOCK} AS _block"], latest_exprs
    ).drop("_block")


def filter_usable(readings: DataFrame) -> DataFrame:
    """Filter deduplicated readings to points with good quality and a finite value."""
    return readings.filter(IS_USABLE).select(TAG_COLUMN, "ts", "value")


def build_segments(points: DataFrame, block_size: timedelta = TIME_BLOCK) -> DataFrame:
    """Pair each point with the tag's next point as ``next_ts`` and ``next_value``; both are null for the last point."""
    return _linked(points, block_size).drop("previous_ts", "previous_value")


def recorded(
    readings: DataFrame, start: datetime, end: datetime, page_size: int = 1000
) -> DataFrame:
    """Return the readings in ``[start, end]``, with row and page numbers per tag."""
    in_range = readings.filter(f"ts >= {literal(start)} AND ts <= {literal(end)}")
    numbered = with_running_total(
        in_range, [TAG_COLUMN], ["ts"], TimeGrid(TIME_BLOCK).floor("ts"), "reading_no"
    )
    return numbered.selectExpr("*", f"(reading_no - 1) div {page_size} + 1 AS page_no")


def get_current_and_end_readings(readings: DataFrame, now: datetime) -> DataFrame:
    """Return each tag's latest reading as of ``now`` and its latest overall, as ``current`` and ``end`` structs.

    The readings need not be deduplicated first, so this is a single aggregation.
    """
    reading_struct = "struct(ts, value, good, units)"
    sort_key = "struct(ts, ingested_at)"
    aggregates = {
        "current": f"max_by({reading_struct}, {sort_key}) FILTER (WHERE ts <= {literal(now)})",
        "end": f"max_by({reading_struct}, {sort_key})",
    }
    return aggregate(readings, [TAG_COLUMN], aggregates)


def get_readings_as_of(queries: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each query to its tag's latest deduplicated reading at or before ``query_time``."""
    return as_of_join(queries, readings, [TAG_COLUMN], "query_time", "ts")


def value_at(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Add linear and step values to each query: null before the tag's first point, forward-filled after its last."""
    matched = get_readings_as_of(queries, build_segments(points))
    return matched.selectExpr(
        *queries.columns,
        f"{_interpolate_segment('query_time')} AS linear_value",
        "value AS step_value",
    )


def values_on_grid(readings: DataFrame, grid: TimeGrid, end: datetime) -> DataFrame:
    """Compute :func:`value_at` for every tag in the deduplicated readings at each grid time from the origin to ``end``.

    Only the first and last points between two grid times matter, so the readings are pre-aggregated to those,
    leaving two rows per grid time in each tag's window partition.
    """
    last_index = grid.last_number(end)
    next_index_expr = (
        f"least(greatest({grid.ceil('ts')}, 0), {last_index + 1}) AS number"
    )
    bucketed = readings.selectExpr(
        TAG_COLUMN, next_index_expr, f"CASE WHEN {IS_USABLE} THEN ts END AS ts", "value"
    )
    boundaries = aggregate(
        bucketed, [TAG_COLUMN, "number"], BOUNDARY_AGGREGATES
    ).selectExpr("*", "2 * number - 1 AS place")
    tags = boundaries.select(TAG_COLUMN).distinct()
    queries = explode_range(tags, "0L", f"{last_index}L", "number").selectExpr(
        "*", "2 * number AS place", "true AS is_probe"
    )
    ffill_window, bfill_window = (
        over([TAG_COLUMN], [order], ROWS_THROUGH_CURRENT)
        for order in ("place", "place DESC")
    )
    filled = boundaries.unionByName(queries, allowMissingColumns=True).selectExpr(
        TAG_COLUMN,
        "is_probe",
        f"{grid.instant('number')} AS query_time",
        f"last(last_ts, true) {ffill_window} AS ts",
        f"last(last_value, true) {ffill_window} AS value",
        f"last(first_ts, true) {bfill_window} AS next_ts",
        f"last(first_value, true) {bfill_window} AS next_value",
    )
    return filled.filter("is_probe").selectExpr(
        TAG_COLUMN,
        "query_time",
        f"{_interpolate_segment('query_time')} AS linear_value",
        "value AS step_value",
    )


def interpolate(points: DataFrame, grid: TimeGrid) -> DataFrame:
    """Linearly interpolate a value at every grid time from each tag's first point to its last."""
    last_index = f"IF(next_ts IS NULL, {grid.floor('ts')}, {grid.ceil('next_ts')} - 1)"
    grid_points = explode_range(
        build_segments(points), grid.ceil("ts"), last_index, "number"
    )
    return grid_points.selectExpr("*", f"{grid.instant('number')} AS tick").selectExpr(
        TAG_COLUMN, "tick AS ts", f"{_interpolate_segment('tick')} AS value"
    )


def downsample(
    points: DataFrame, start: datetime, end: datetime, intervals: int = 300
) -> DataFrame:
    """Downsample for plotting with M4: keep the first, last, minimum and maximum point of each interval.

    Intervals include their start, and ties on value go to the earliest point.
    """
    offset = f"unix_micros(ts) - ({micros(start)}L)"
    rate = Fraction(intervals, micros(end - start))
    interval_expr = (
        f"(({offset}) * {rate.numerator}L) div {rate.denominator}L AS interval_no"
    )
    extrema = {
        "lowest": "min(struct(value, ts))",
        "highest": "min(struct(-value AS negated, ts, value))",
    }
    interval_stats = aggregate(
        points.filter(f"ts >= {literal(start)} AND ts < {literal(end)}"),
        [TAG_COLUMN, interval_expr],
        {**BOUNDARY_AGGREGATES, **extrema},
    )
    flag_prefixes = {
        "is_first": "first_",
        "is_last": "last_",
        "is_min": "lowest.",
        "is_max": "highest.",
    }
    point_structs = ", ".join(
        struct({"ts": f"{prefix}ts", "value": f"{prefix}value"})
        for prefix in flag_prefixes.values()
    )
    return interval_stats.selectExpr(
        "*", f"inline(array_distinct(array({point_structs})))"
    ).selectExpr(
        TAG_COLUMN,
        "ts",
        "interval_no",
        "value",
        *alias_exprs(
            {flag: f"ts = {prefix}ts" for flag, prefix in flag_prefixes.items()}
        ),
    )


def split_segments_at_grid(segments: DataFrame, grid: TimeGrid) -> DataFrame:
    """Split :func:`build_segments` output at grid boundaries, adding ``bucket_start``, ``covered_micros`` and ``total``.

    A row without a next point yields one zero-length segment in its own bucket.
    """
    first_bucket = grid.floor("ts")
    exploded = explode_range(
        segments,
        first_bucket,
        f"coalesce({grid.ceil('next_ts')} - 1, {first_bucket})",
        "number",
    )
    clipped = exploded.selectExpr(
        "*",
        f"{grid.instant('number')} AS bucket_start",
        f"greatest(ts, {grid.instant('number')}) AS piece_start",
        f"least(coalesce(next_ts, ts), {grid.instant('number + 1')}) AS piece_end",
    )
    return clipped.selectExpr("*", *alias_exprs(_integral("piece_start", "piece_end")))


def aggregate_time_weighted(points: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute the seconds covered, integral (value-seconds) and time-weighted mean per tag and bucket the curve covers.

    Only non-empty buckets are aggregated. Each empty bucket lies within a single segment and is derived from it
    afterwards, so memory use does not grow with the length of a gap.
    """
    split_segments = split_segments_at_grid(
        _aggregate_nonempty_buckets(points, grid), grid
    )
    buckets = split_segments.filter(
        f"number = own_number OR number < {grid.floor('next_ts')}"
    ).selectExpr(
        TAG_COLUMN,
        "bucket_start",
        "IF(number = own_number, own_micros, covered_micros) / 1e6 AS covered_seconds",
        "IF(number = own_number, own_total, total) AS total",
    )
    return buckets.filter("covered_seconds > 0").selectExpr(
        "*", "total / covered_seconds AS average"
    )


def aggregate_event_weighted(points: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum per tag and non-empty bucket."""
    return aggregate(
        points,
        [TAG_COLUMN, f"{grid.start('ts')} AS bucket_start"],
        EVENT_WEIGHTED_AGGREGATES,
    )


def summarize_readings(
    readings: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute seven statistics per tag from deduplicated readings, as rows of ``basis``, ``summary_type`` and ``value``.

    ``start`` and ``end`` optionally clip the curve to ``[start, end)``. Values at the bounds are interpolated,
    so points just outside the range still affect the time-weighted statistics.
    """
    start_ts = f"timestamp({literal(start)})"
    end_ts = f"timestamp({literal(end)})"
    clipped = build_segments(filter_usable(readings)).selectExpr(
        "*",
        f"greatest(ts, {start_ts}) AS piece_start",
        f"least(coalesce(next_ts, ts), {end_ts}) AS piece_end",
    )
    integral = _integral("piece_start", "piece_end")
    segment_exprs = {
        name: f"CASE WHEN piece_start < piece_end THEN {expr} END"
        for name, expr in integral.items()
    }
    in_range_value = f"CASE WHEN (ts < {start_ts} OR ts >= {end_ts}) IS NOT TRUE THEN value END AS value"
    contributions = clipped.selectExpr(
        TAG_COLUMN, in_range_value, *alias_exprs(segment_exprs)
    )
    # Keep tags with no usable readings in the output.
    contributions = contributions.unionByName(
        readings.filter(f"{IS_USABLE} IS NOT TRUE").select(TAG_COLUMN),
        allowMissingColumns=True,
    )
    stats = aggregate(
        contributions,
        [TAG_COLUMN],
        {
            "area": "sum(total)",
            "seconds": "sum(covered_micros) / 1e6",
            **EVENT_WEIGHTED_AGGREGATES,
        },
    )
    return stats.selectExpr(
        TAG_COLUMN,
        """stack(7,
            'TimeWeighted', 'Total', area,
            'TimeWeighted', 'Average', area / seconds,
            'EventWeighted', 'Total', total,
            'EventWeighted', 'Average', average,
            'EventWeighted', 'Minimum', min_value,
            'EventWeighted', 'Maximum', max_value,
            'EventWeighted', 'Count', double(reading_count)) AS (basis, summary_type, value)""",
    )


def _linked(points: DataFrame, block_size: timedelta = TIME_BLOCK) -> DataFrame:
    return with_neighbours(
        points, [TAG_COLUMN], "ts", TimeGrid(block_size).floor("ts"), ["ts", "value"]
    )


def _aggregate_nonempty_buckets(points: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return each non-empty bucket's last segment, with the bucket's ``own_number``, ``own_micros`` and ``own_total``."""
    bucket_start = grid.instant("own_number")
    bucket_end = grid.instant("own_number + 1")
    bucketed = _linked(points).selectExpr("*", f"{grid.floor('ts')} AS own_number")
    # Within a bucket, each point contributes its outgoing segment; the first also contributes its incoming segment.
    clipped = bucketed.selectExpr(
        "*",
        f"IF(previous_ts < {bucket_start}, {bucket_start}, ts) AS piece_start",
        f"least(coalesce(next_ts, ts), {bucket_end}) AS piece_end",
    )
    incoming_area = _integral("piece_start", "ts", _INCOMING_SEGMENT)["total"]
    outgoing_area = _integral("ts", "piece_end")["total"]
    aggregates = {
        "own_micros": "sum(unix_micros(piece_end) - unix_micros(piece_start))",
        "own_total": f"sum(IF(piece_start < ts, {incoming_area}, 0) + {outgoing_area})",
        **{
            name: f"max({name}) FILTER (WHERE next_ts IS NULL OR next_ts >= {bucket_end})"
            for name in _OUTGOING_SEGMENT
        },
    }
    # If buckets never cross a block boundary, also group by block to reuse the existing partitioning.
    is_aligned = all(
        micros(time_value) % micros(grid.step) == 0
        for time_value in (TIME_BLOCK, grid.origin)
    )
    block_keys = [f"{_BLOCK} AS _block"] if is_aligned else []
    return aggregate(clipped, [TAG_COLUMN, "own_number", *block_keys], aggregates).drop(
        "_block"
    )


def _interpolate_segment(
    query_ts: str, segment: Sequence[str] = _OUTGOING_SEGMENT
) -> str:
    """Return SQL that interpolates a segment at ``query_ts``, clamped to its endpoint values in case of rounding error."""
    ts, value, next_ts, next_value = segment
    fraction = f"(unix_micros({query_ts}) - unix_micros({ts})) / (unix_micros({next_ts}) - unix_micros({ts}))"
    interpolated = f"{value} + ({next_value} - {value}) * ({fraction})"
    clamped = f"least(greatest({interpolated}, least({value}, {next_value})), greatest({value}, {next_value}))"
    return f"IF({next_ts} IS NULL OR {ts} IS NULL OR {query_ts} = {ts}, {value}, {clamped})"


def _integral(
    start: str, end: str, segment: Sequence[str] = _OUTGOING_SEGMENT
) -> dict[str, str]:
    return {
        "covered_micros": f"unix_micros({end}) - unix_micros({start})",
        "total": f"({_interpolate_segment(start, segment)} + {_interpolate_segment(end, segment)}) / 2 * {seconds_between(start, end)}",
    }
