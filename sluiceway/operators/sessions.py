"""Web sessionization: group hits by property and visitor, splitting where inactivity exceeds the session gap.

Hits less than one gap apart always belong to the same session. Hits are therefore pre-aggregated into time
buckets one gap wide, and only these *partial sessions* are sorted per visitor. This limits skew: even a
high-volume crawler has at most one partial session per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from sluiceway.functions.grid import TimeGrid, seconds_between
from sluiceway.functions.sql import alias_exprs, micros
from sluiceway.operators.compare import distinct_rows
from sluiceway.operators.ordered import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT, over
from sluiceway.operators.reshape import aggregate

SESSION_GAP = timedelta(minutes=30)
VISITOR_KEYS = ("property_id", "user_id")

# Hit columns required for sessionization.
SESSION_INPUTS = ("hit_id", *VISITOR_KEYS, "ts", "event_name", "is_key_event")

# Session attributes taken from the first hit, mapped to their source columns.
FIRST_TOUCH = {
    "landing_page": "page_path",
    "session_source": "traffic_source",
    "session_medium": "medium",
}

SESSION_SECONDS = seconds_between("session_start", "session_end")
IS_ENGAGED = f"({SESSION_SECONDS} >= 10 OR page_views >= 2 OR key_events > 0)"

_VISITOR_TYPE = (
    "IF(to_date(ts) = to_date(first_seen), 'new', 'returning') AS visitor_type"
)

_COUNTS = {
    "hit_count": "count(*)",
    "page_views": "count_if(event_name = 'page_view')",
    "key_events": "count_if(is_key_event)",
}


def deduplicate_hits(hits: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select and deduplicate hit columns. Rows sharing a ``hit_id`` are exact duplicates, so no sort is needed."""
    return distinct_rows(hits.select(*dict.fromkeys(["hit_id", *columns])))


def with_visitor_type(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Return known visitors' hits, labelled ``new`` on their first-seen date in ``history``, otherwise ``returning``."""
    first_seen = aggregate(history, VISITOR_KEYS, {"first_seen": "min(ts)"})
    return (
        hits.join(first_seen, list(VISITOR_KEYS))
        .selectExpr("*", _VISITOR_TYPE)
        .drop("first_seen")
    )


def build_partial_sessions(
    hits: DataFrame,
    gap: timedelta = SESSION_GAP,
    first_touch: Mapping[str, str] = FIRST_TOUCH,
) -> DataFrame:
    """Aggregate deduplicated hits into one partial session per known visitor and time bucket (``cell``)."""
    aggregates = {
        "session_start": "min(ts)",
        "session_end": "max(ts)",
        **_COUNTS,
        **{
            name: f"min_by({column}, struct(ts, hit_id))"
            for name, column in first_touch.items()
        },
    }
    return aggregate(
        hits.filter("user_id IS NOT NULL"),
        [*VISITOR_KEYS, f"{TimeGrid(gap).floor('ts')} AS cell"],
        aggregates,
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge the output of :func:`build_partial_sessions`, or previously computed sessions, into complete sessions.

    The input must also include ``landing_page`` and ``first_hit_id``, the tiebreaker for ``session_start``.
    """
    sort_key = "struct(session_start, first_hit_id)"
    aggregates = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
        **{name: f"sum({name})" for name in _COUNTS},
        **{
            name: f"min_by({name}, {sort_key})"
            for name in ("first_hit_id", "landing_page")
        },
    }
    merged = aggregate(
        _number_sessions(partial_sessions, gap),
        [*VISITOR_KEYS, "session_no"],
        aggregates,
    )
    return merged.drop("session_no").selectExpr("*", f"{IS_ENGAGED} AS engaged")


def sessionize(hits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Assign each deduplicated hit from a known visitor to a session.

    Adds ``session_no`` and ``hit_no`` (1-based), ``session_start``, ``session_seconds``, ``engaged``, the
    :data:`FIRST_TOUCH` columns, and a ``visitor_type`` that is ``new`` on the date of the visitor's first hit.
    """
    # Spark would infer these null filters for only one side of the join. Making them explicit lets both share a scan.
    hits = hits.filter(
        " AND ".join(
            f"{expr} IS NOT NULL"
            for expr in (*VISITOR_KEYS, "ts", TimeGrid(gap).floor("ts"))
        )
    )
    first_touch = {
        name: column for name, column in FIRST_TOUCH.items() if column in hits.columns
    }
    session_keys = [*VISITOR_KEYS, "session_no"]
    order_by = ["session_start"]
    session_window = over(
        session_keys,
        order_by,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    session_exprs = {
        "session_start": f"min(session_start) {session_window}",
        "session_end": f"max(session_end) {session_window}",
        "page_views": f"sum(page_views) {session_window}",
        "key_events": f"sum(key_events) {session_window}",
        "hits_before": f"coalesce(sum(hit_count) {over(session_keys, order_by, ROWS_BEFORE_CURRENT)}, 0)",
        **{name: f"first({name}) {session_window}" for name in first_touch},
    }
    numbered = _number_sessions(build_partial_sessions(hits, gap, first_touch), gap)
    session_buckets = numbered.selectExpr(
        *session_keys, "cell", "first_seen", *alias_exprs(session_exprs)
    ).selectExpr(
        *session_keys,
        *first_touch,
        "cell",
        "first_seen",
        "hits_before",
        "session_start",
        f"{SESSION_SECONDS} AS session_seconds",
        f"{IS_ENGAGED} AS engaged",
    )
    bucketed_hits = hits.filter("user_id IS NOT NULL").selectExpr(
        "*", f"{TimeGrid(gap).floor('ts')} AS cell"
    )
    return (
        bucketed_hits.join(session_buckets, [*VISITOR_KEYS, "cell"])
        .selectExpr(
            "*",
            f"hits_before + row_number() {over([*VISITOR_KEYS, 'cell'], ['ts', 'hit_id'])} AS hit_no",
            _VISITOR_TYPE,
        )
        .drop("cell", "first_seen", "hits_before")
    )


def _number_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    order_by = ["session_start"]
    idle_micros = f"unix_micros(session_start) - unix_micros(max(session_end) {over(VISITOR_KEYS, order_by, ROWS_BEFORE_CURRENT)})"
    flagged = partial_sessions.selectExpr(
        "*",
        f"IF({idle_micros} <= {micros(gap)}L, 0L, 1L) AS _opens",
        f"min(session_start) {over(VISITOR_KEYS, order_by, ROWS_THROUGH_CURRENT)} AS first_seen",
    )
    # The default window frame includes ties, so rows with the same start get the same session number in any order.
    return flagged.selectExpr(
        "*", f"sum(_opens) {over(VISITOR_KEYS, order_by)} AS session_no"
    ).drop("_opens")
