"""Cursor-based incremental reads and watermark tracking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import literal, quote_path


def read_since(
    rows: DataFrame,
    cursor: str,
    since: datetime | None,
    until: datetime | None = None,
    *,
    inclusive: bool = False,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return the rows after ``since``, up to and including ``until``. Both bounds are pushed down to the scan.

    By default, reads of adjacent ranges never duplicate or miss a row. ``inclusive`` also returns rows exactly
    at ``since``, and ``lookback`` rereads an overlapping range to capture late-arriving rows.
    """
    cursor_col = quote_path(cursor)
    rows = rows.filter(f"{cursor_col} IS NOT NULL")
    if since is not None:
        rows = rows.filter(
            f"{cursor_col} {'>=' if inclusive or lookback else '>'} {literal(since - lookback)}"
        )
    return rows if until is None else rows.filter(f"{cursor_col} <= {literal(until)}")


def read_next_batch(
    rows: DataFrame, cursor: str, since: datetime | None, batch_size: int
) -> DataFrame:
    """Return the oldest ``batch_size`` rows after ``since``, plus ties with the last, and add ``next_cursor``.

    Including ties lets the next read start strictly after that cursor without missing rows.
    """
    cursor_col = quote_path(cursor)
    candidates_df = read_since(rows, cursor, since)
    oldest_df = (
        candidates_df.selectExpr(f"{cursor_col} AS position")
        .orderBy("position")
        .limit(batch_size)
    )
    upper_bound = oldest_df.agg(F.max("position")).scalar()
    return candidates_df.withColumn("next_cursor", upper_bound).filter(
        f"{cursor_col} <= next_cursor"
    )


def time_slices(
    spark: SparkSession, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Split a time range into rows of ``window_start`` and ``window_end``, truncating the last at ``end``."""
    grid = TimeGrid(step, start)
    return spark.range(grid.steps_to(end)).selectExpr(
        f"{grid.instant('id')} AS window_start",
        f"least({grid.instant('id + 1')}, {literal(end)}) AS window_end",
    )


def advance_watermarks(reads_df: DataFrame, cap: datetime) -> DataFrame:
    """Add the next watermark as ``new_mark``, computed from ``previous_mark``, ``run_max`` and ``failed``.

    A watermark never advances past ``cap`` (the run's start time) and never decreases. It is unchanged if the
    read failed or returned no rows.
    """
    next_watermark = f"greatest(previous_mark, least(run_max, {literal(cap)}))"
    return reads_df.selectExpr(
        "*",
        f"IF(failed OR run_max IS NULL, previous_mark, {next_watermark}) AS new_mark",
    )
