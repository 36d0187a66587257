"""Helpers for running streaming queries that write each micro-batch to tables exactly once."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.sql import quote
from sluiceway.storage import Storage

BatchHandler = Callable[[DataFrame, str], None]
"""Processes a micro-batch. The string is its write label, an idempotency key that is stable across replays."""


def start(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, **trigger
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. ``trigger`` is passed to ``DataStreamWriter.trigger``.

    On restart, Spark replays the unfinished batch from the checkpoint, and tables skip any write whose label
    is already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each checkpoint has its own query ID, so labels from a new checkpoint never collide with older ones.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id[:13]}.{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def split_batches_by_arrival(
    handler: BatchHandler, arrival_column: str, steps: int
) -> BatchHandler:
    """Wrap ``handler`` to process each batch in ``steps`` equal arrival-time intervals, each with its own label.

    Spark never splits a file across micro-batches. This splits batches of any size, so a restart reprocesses
    at most one interval.
    """

    def process_sub_batches(batch_df: DataFrame, label: str) -> None:
        ts = quote(arrival_column)
        min_ts, max_ts = batch_df.selectExpr(
            f"unix_micros(min({ts}))", f"unix_micros(max({ts}))"
        ).first()
        bounds = (
            []
            if min_ts == max_ts
            else [
                min_ts + (max_ts - min_ts) * step // steps for step in range(1, steps)
            ]
        )
        predicates = [
            "false",
            *(
                f"({ts} <= timestamp_micros({bound}L) OR {ts} IS NULL)"
                for bound in bounds
            ),
            "true",
        ]
        for step, (previous, current) in enumerate(itertools.pairwise(predicates), 1):
            handler(
                batch_df.filter(f"{current} AND NOT {previous}"),
                f"{label}.{step}of{steps}",
            )

    return process_sub_batches if steps > 1 else handler


def read_checkpoint_offsets(
    spark: SparkSession, checkpoint: str, batches_back: int = 0
) -> list[dict]:
    """Return each source's end offset as of ``batches_back`` batches before the latest, or ``[]`` if there is none."""
    storage = Storage(spark, checkpoint)
    offsets_dir = f"{checkpoint}/offsets"
    batch_id = (
        max(
            (int(name) for name in storage.names(offsets_dir) if name.isdigit()),
            default=-1,
        )
        - batches_back
    )
    # A Spark offset log entry has a version line, a metadata line, and then one line per source.
    lines = (
        storage.read_text(f"{offsets_dir}/{batch_id}").splitlines()[2:]
        if batch_id >= 0
        else []
    )
    return [{} if line == "-" else json.loads(line) for line in lines]


def get_stream_id(label: str) -> str:
    """Return the label prefix shared by all batches of a stream."""
    return label.partition(".")[0]


def drain(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process all data available at call time in bounded micro-batches, then stop."""
    query = start(stream, handler, checkpoint, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def catch_up(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process batches until the source offset stops advancing, then stop. Use for sources that cap their own offset."""
    query = start(stream, handler, checkpoint)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
