"""Operators on intervals from ``start_time`` to ``end_time``. Bounds are inclusive; a null end is open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.grid import TimeGrid, seconds_between
from sluiceway.functions.sql import ceil_div, floor_div, literal, micros, struct
from sluiceway.operators.ordered import TIME_BLOCK, time_block
from sluiceway.operators.reshape import aggregate, explode_range, union_all

# Cell widths for range aggregation. Each is a multiple of the previous width.
SUMMARY_CELLS = (timedelta(minutes=4), timedelta(hours=2), timedelta(hours=128))

_POINTS_PER_CELL = 128
_CELL_WIDTH_DIVISOR = 40
_FAR_FUTURE = micros(datetime.max)

_PARENT_CELL_KEYS = ("_key", "_level", "_home")
_CELL_AGGREGATES = {
    "points": "count(*)",
    "lowest": "min(value)",
    "highest": "max(value)",
    "total": "sum(value)",
}


def filter_overlapping(
    intervals_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the intervals that overlap the range from ``start`` to ``end``."""
    return intervals_df.filter(
        f"start_time <= {literal(end)} AND (end_time IS NULL OR end_time >= {literal(start)})"
    )


def explode_periods(
    intervals_df: DataFrame, grid: TimeGrid, num_periods: int
) -> DataFrame:
    """Explode each interval into one row per period it overlaps among the grid's first ``num_periods`` periods.

    Adds ``period_start`` and ``overlap_seconds``. The periods are computed arithmetically, so no join is needed.
    Intervals that have no start or end before they start are dropped.
    """
    valid_df = intervals_df.filter("start_time <= coalesce(end_time, start_time)")
    first = f"greatest({grid.ceil('start_time')} - 1, 0)"
    last = f"least({grid.floor('end_time')}, {num_periods - 1}L)"
    start = grid.instant("_period")
    end = grid.instant("_period + 1")
    overlap = seconds_between(
        f"greatest(start_time, {start})", f"least(end_time, {end})"
    )
    exploded_df = explode_range(valid_df, first, last, "_period")
    return exploded_df.selectExpr(
        "*", f"{start} AS period_start", f"{overlap} AS overlap_seconds"
    ).drop("_period")


def choose_cell_widths(points_df: DataFrame, key: str) -> list[timedelta]:
    """Return the default cell widths, adding finer ones until the densest key has few points per cell."""
    widths = list(SUMMARY_CELLS)
    sample_width = SUMMARY_CELLS[1]
    counts_df = aggregate(
        points_df, [key, TimeGrid(sample_width).floor("ts")], {"points": "count(*)"}
    )
    (max_points,) = counts_df.selectExpr("coalesce(max(points), 0)").first()
    while (
        max_points * (widths[0] / sample_width) > _POINTS_PER_CELL
        and micros(widths[0]) % _CELL_WIDTH_DIVISOR == 0
    ):
        widths.insert(0, widths[0] / _CELL_WIDTH_DIVISOR)
    return widths


def summarize_within(
    intervals_df: DataFrame,
    points_df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    cell_widths: Sequence[timedelta] = SUMMARY_CELLS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the count, min, max and mean ``value`` of the points of ``key`` whose ``ts`` is in each interval.

    To avoid rescanning the same points for long or overlapping intervals, points are pre-aggregated into
    cells of increasing width. Each interval is covered by a few coarse cells in the middle and finer ones
    toward its bounds. Individual points are only joined in the finest cell at each bound.

    :param id_cols: the columns that, together with ``key``, identify an interval.
    :param cell_widths: the cell width at each level; see :func:`choose_cell_widths`.
    :param num_partitions: partition count for the individual points and fine cells, which are similar in number; see
        ``reshape.estimate_partition_count``. Points partitioned by ``ordered.time_block`` aggregate without a shuffle.
    """
    widths = [1, *map(micros, cell_widths)]
    if any(coarser % finer for finer, coarser in zip(widths, widths[1:])):
        raise ValueError("each cell width must be a multiple of the one before")
    # A fine cell fits within one time block. Coarse cells are few, but all intervals of a key may match the same
    # one, so they use a separate join whose skewed partitions Spark can split.
    first_coarse_level = sum(micros(TIME_BLOCK) % width == 0 for width in widths[:-1])
    fine_df = _aggregate_fine_cells(points_df, key, widths, first_coarse_level)
    if num_partitions is not None:
        fine_df = fine_df.repartition(num_partitions, *_PARENT_CELL_KEYS)
    coarse_df = aggregate(
        _assign_cells(points_df, key, widths, range(first_coarse_level, len(widths))),
        [*_PARENT_CELL_KEYS, "cell"],
        _CELL_AGGREGATES,
    )
    join_condition = f"{key} = _key AND level = _level AND home = _home AND cell >= first_cell AND cell < end_cell"
    agg_exprs = {
        "reading_count": "coalesce(sum(points), 0)",
        "min_value": "min(lowest)",
        "max_value": "max(highest)",
        "avg_value": "sum(total) / sum(points)",
    }
    runs_df = _covering_runs(intervals_df, [*id_cols, key], widths)
    joined_dfs = [
        runs_df.filter(f"level < {first_coarse_level}").join(
            fine_df, expr(join_condition)
        ),
        runs_df.filter(f"level >= {first_coarse_level}").join(
            coarse_df, expr(join_condition), "left"
        ),
    ]
    return aggregate(union_all(joined_dfs), [*id_cols, key], agg_exprs)


def _home(cell: str, level: int, widths: Sequence[int]) -> str:
    """Build an expression for a cell's parent at the next coarser level. Top-level cells all share parent 0."""
    return (
        floor_div(cell, widths[level + 1] // widths[level])
        if level + 1 < len(widths)
        else "0L"
    )


def _assign_cells(
    points_df: DataFrame, key: str, widths: Sequence[int], levels: Sequence[int]
) -> DataFrame:
    """Explode each point into one row per level, with its cell at that level."""

    def build_cell_struct(level: int) -> str:
        cell = floor_div("unix_micros(ts)", widths[level])
        return struct(
            {"_level": str(level), "_home": _home(cell, level, widths), "cell": cell}
        )

    cells_expr = f"inline(array({', '.join(map(build_cell_struct, levels))}))"
    return points_df.selectExpr(
        f"{key} AS _key", f"{time_block([key], 'ts')} AS _block", cells_expr, "value"
    )


def _aggregate_fine_cells(
    points_df: DataFrame, key: str, widths: Sequence[int], num_levels: int
) -> DataFrame:
    """Compute cell aggregates for the finest ``num_levels`` levels. Level 0 holds the individual points."""
    point_cells_df = _assign_cells(points_df, key, widths, [0]).selectExpr(
        *_PARENT_CELL_KEYS,
        "cell",
        "1L AS points",
        "value AS lowest",
        "value AS highest",
        "value AS total",
    )
    if num_levels == 1:
        return point_cells_df
    aggregated_df = aggregate(
        _assign_cells(points_df, key, widths, range(1, num_levels)),
        [*_PARENT_CELL_KEYS, "cell", "_block"],
        _CELL_AGGREGATES,
    )
    return union_all([point_cells_df, aggregated_df.drop("_block")])


def _covering_runs(
    intervals_df: DataFrame, keep: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Return, per interval and level, the runs of cells fully inside the interval whose parent cell is not."""
    start = "unix_micros(start_time)"
    end = f"coalesce(unix_micros(end_time), {_FAR_FUTURE}L) + 1"
    bounds = [
        f"{ceil_div(start, width)} AS low{level}" for level, width in enumerate(widths)
    ]
    bounds += [
        f"{floor_div(end, width)} AS high{level}" for level, width in enumerate(widths)
    ]

    def build_run_struct(level: int, first: str, stop: str) -> str:
        return struct(
            {
                "level": str(level),
                "home": _home(first, level, widths),
                "first_cell": first,
                "end_cell": stop,
            }
        )

    top_level = len(widths) - 1
    runs = [build_run_struct(top_level, f"low{top_level}", f"high{top_level}")]
    for level in range(top_level):
        ratio = widths[level + 1] // widths[level]
        inner_low = f"low{level + 1} * {ratio}L"
        inner_high = f"high{level + 1} * {ratio}L"
        runs.append(
            build_run_struct(level, f"low{level}", f"least(high{level}, {inner_low})")
        )
        runs.append(
            build_run_struct(
                level, f"greatest({inner_low}, {inner_high})", f"high{level}"
            )
        )
    exploded_df = intervals_df.selectExpr(*keep, *bounds).selectExpr(
        *keep, f"inline(array({', '.join(runs)}))"
    )
    # Keep the top-level run even if it is empty, so every interval has at least one row.
    return exploded_df.filter(f"first_cell < end_cell OR level = {top_level}")
