"""Incremental sessionization of a stream of web hits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import micros
from sluiceway.operators.relations import KeySet
from sluiceway.operators.sessions import (
    SESSION_GAP,
    SESSION_INPUTS,
    VISITOR_KEYS,
    merge_partial_sessions,
    build_partial_sessions,
)
from sluiceway.streaming.runner import drain, split_batches_by_arrival
from sluiceway.tables import AppendOnceTable, KeyedTable

HIT_COLUMNS = (*SESSION_INPUTS, "page_path", "received_at")


class SessionTable:
    """A table with one row per session. A late hit can extend a session or merge two, replacing the old rows.

    Session aggregates are mergeable, so earlier hits are never reprocessed. A batch needs only its new hits
    and those visitors' sessions that end no more than ``gap`` before the earliest new hit.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP):
        self.root = root
        self.gap = gap
        self.hits = AppendOnceTable(spark, f"{root}/hits", ["ts", "hit_id"])
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            [*VISITOR_KEYS, "session_start"],
            sort_by=["session_end"],
        )

    def follow(self, hits: DataFrame, steps: int = 1) -> None:
        """Process available hits, splitting batches into ``steps`` by arrival time. Call again to resume."""
        identified_hits = hits.filter("user_id IS NOT NULL").select(*HIT_COLUMNS)
        drain(
            identified_hits,
            split_batches_by_arrival(self.apply, "received_at", steps),
            f"{self.root}/_checkpoint",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch of hits. ``label`` must not be empty."""
        self.hits.append(batch_df, label)
        new_hits = self.hits.written_by(label)
        partials = build_partial_sessions(
            new_hits, self.gap, {"first_hit_id": "hit_id", "landing_page": "page_path"}
        ).drop("cell")
        visitor_keys, time_filter = None, None
        if self.sessions.exists():
            (min_ts,) = new_hits.selectExpr("coalesce(unix_micros(min(ts)), 0)").first()
            visitor_keys = KeySet.of(new_hits, VISITOR_KEYS)
            time_filter = (
                f"session_end >= timestamp_micros({min_ts - micros(self.gap)}L)"
            )
            partials = partials.unionByName(
                self.sessions.read(visitor_keys, time_filter).drop("engaged")
            )
        self.sessions.restate(
            merge_partial_sessions(partials, self.gap),
            label,
            scope=visitor_keys,
            where=time_filter,
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("key_events", "first_hit_id")
