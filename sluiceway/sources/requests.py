"""Build request DataFrames for :func:`sluiceway.sources.paging.paginate_requests`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import literal, micros, quote_path
from sluiceway.operators.relations import enrich
from sluiceway.operators.reshape import explode_range, with_columns


def build_child_requests(
    parents_df: DataFrame, endpoint: str, path_columns: Sequence[str], sync_run: int
) -> DataFrame:
    """Build one request per distinct parent, concatenating ``path_columns`` to form the ``parent_path``."""
    path_expr = " || '/' || ".join(
        f"string({quote_path(column)})" for column in path_columns
    )
    paths_df = (
        parents_df.selectExpr(f"{path_expr} AS parent_path")
        .filter("parent_path IS NOT NULL")
        .distinct()
    )
    id_expr = f"xxhash64({literal(endpoint)}, parent_path, {literal(sync_run)})"
    return paths_df.selectExpr(
        f"{id_expr} AS request_id", f"{literal(endpoint)} AS endpoint", "parent_path"
    )


def apply_watermarks(
    requests_df: DataFrame,
    watermarks_df: DataFrame,
    default_start: datetime | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Add ``since`` to each request: its watermark (``new_mark``) minus ``lookback``, or else ``default_start``.

    The lookback only widens the read window. Re-reading rows is safe because keyed table merges are idempotent.
    """
    join_key = "struct(endpoint, parent_path)"
    since_expr = f"timestamp_micros(unix_micros(new_mark) - {micros(lookback)}L)"
    joined_df = enrich(
        requests_df, watermarks_df, {join_key: join_key}, {"since": since_expr}
    )
    return with_columns(
        joined_df, {"since": f"coalesce(since, {literal(default_start)})"}
    )


def split_time_ranges(
    requests_df: DataFrame, until: datetime, step: timedelta
) -> DataFrame:
    """Split each request's range, from its ``since`` to ``until``, into requests that can be fetched in parallel."""
    grid = TimeGrid(step, until)
    slices_df = explode_range(requests_df, grid.floor("since"), "-1L", "_slice")
    slice_columns = {
        "request_id": "xxhash64(request_id, _slice)",
        "since": f"greatest(since, {grid.instant('_slice')})",
        "until": grid.instant("_slice + 1"),
    }
    return with_columns(slices_df, slice_columns).drop("_slice")
