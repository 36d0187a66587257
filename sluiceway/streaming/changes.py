"""Apply typed CDC streams to current-state or history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluiceway.operators.audit import missing_field_reason
from sluiceway.session import run_concurrently
from sluiceway.streaming.runner import BatchHandler, drain, split_batches_by_arrival
from sluiceway.tables import KeyedTable, Table


def get_quarantine_table(target: Table) -> Table:
    """Return the quarantine table for the target's rejected rows, stored under the target's directory."""
    return Table(target.spark, f"{target.path}/_quarantine")


def with_quarantine(
    write: BatchHandler, quarantine: Table, reason_expr: str
) -> BatchHandler:
    """Return a batch handler that quarantines rows where ``reason_expr`` is not null and writes the rest."""

    def handle_batch(batch_df: DataFrame, label: str) -> None:
        flagged_df = batch_df.selectExpr("*", f"{reason_expr} AS _reason")
        valid_df = flagged_df.filter("_reason IS NULL").drop("_reason")
        rejected_df = flagged_df.filter("_reason IS NOT NULL")
        run_concurrently(
            quarantine.spark,
            [
                lambda: write(valid_df, label),
                lambda: quarantine.append(rejected_df, label),
            ],
        )

    return handle_batch


def stream_changes(
    changes_df: DataFrame,
    target: KeyedTable,
    required_columns: Sequence[str],
    after_batch: BatchHandler | None = None,
    steps: int = 1,
    arrival_column: str = "landed_at",
) -> None:
    """Merge all available changes into ``target``, quarantining rows missing a value in ``required_columns``.

    Subsequent calls resume from the checkpoint stored under the target's directory.

    :param after_batch: callback that updates derived tables after each batch is merged.
    :param steps: number of ``arrival_column`` ranges to split each micro-batch into for merging.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        target.merge(batch_df, label)
        if after_batch:
            after_batch(batch_df, label)

    handler = with_quarantine(
        split_batches_by_arrival(merge_batch, arrival_column, steps),
        get_quarantine_table(target),
        missing_field_reason(required_columns),
    )
    drain(changes_df, handler, f"{target.path}/_checkpoint")
