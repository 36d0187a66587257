"""Sync tables directly from caller-supplied sources: connectors, Spark data sources and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from sluiceway.functions.sql import literal
from sluiceway.operators.audit import invalid_values_reason, missing_field_reason
from sluiceway.operators.changes import IS_DELETE, build_change_feed
from sluiceway.operators.conform import BAD_FIELDS
from sluiceway.plans.catalog import (
    TableSpec,
    build_catalog,
    collect_configs,
    resolve_catalog,
)
from sluiceway.plans.sync import to_folder_name
from sluiceway.plans.table import Mode
from sluiceway.session import materialize, run_concurrently
from sluiceway.sources.connector import Connection, Source, TableInfo
from sluiceway.streaming.changes import get_quarantine_table, with_quarantine
from sluiceway.streaming.runner import BatchHandler, catch_up, read_checkpoint_offsets
from sluiceway.tables import (
    CurrentTable,
    HistoryTable,
    KeyedTable,
    SnapshotHistoryTable,
    SnapshotTable,
    Table,
    publish,
)


def ingest_sources(
    sources: Mapping[str | None, Source], specs: Sequence[TableSpec], root: str
) -> dict[str, Table]:
    """Sync the specified tables under ``root``, publish them by name, and return them keyed by destination.

    Nothing is read or written if any spec is invalid. Call again to bring the tables up to date.
    """
    spark = next(iter(sources.values())).spark
    infos = [
        sources[spec.source_name].describe(spec.table_name, **spec.options)
        for spec in specs
    ]
    configs = collect_configs(resolve_catalog(build_catalog(spark, specs, infos)))
    if errors := {
        config.destination: config.problem for config in configs if config.problem
    }:
        raise ValueError(f"invalid table specifications: {errors}")
    if len({config.destination for config in configs}) < len(configs):
        raise ValueError("two table specifications have the same destination")

    def sync_table(config: Row, spec: TableSpec, info: TableInfo) -> tuple[str, Table]:
        source = sources[spec.source_name]
        path = f"{root}/{to_folder_name(config.destination)}"
        if config.mode == Mode.SNAPSHOT:
            target = _load_snapshot(source, config, spec, path)
        else:
            target = _ingest_stream(source, config, spec, info, path)
        if target.exists():
            publish(target, config.destination)
        return config.destination, target

    return dict(
        run_concurrently(
            spark, (partial(sync_table, *args) for args in zip(configs, specs, infos))
        )
    )


def ingest_connection(
    connection: Connection, specs: Sequence[TableSpec], root: str
) -> dict[str, Table]:
    """Run :func:`ingest_sources` for tables from a single connection."""
    return ingest_sources({None: connection, connection.name: connection}, specs, root)


def process_backlog(
    connection: Connection, table_name: str, target: KeyedTable, required: Sequence[str]
) -> Table:
    """Merge a connector's stream into ``target`` in connector-defined batches, logging the progress of each.

    The returned log has ``batch_no`` (from 1), ``start_offset`` and ``end_offset`` as JSON, ``row_count``,
    ``rejected_rows`` and the target's ``live_rows`` after the merge. A restart re-reads only the unfinished batch.
    """
    spark = target.spark
    checkpoint = f"{target.path}/_checkpoint"
    progress_log = Table(target.spark, f"{target.path}/_progress")

    def process_batch(fetched_df: DataFrame, label: str) -> None:
        batch_df = materialize(fetched_df, "fetched")
        reject_reason = missing_field_reason(required)
        with_quarantine(target.merge, get_quarantine_table(target), reject_reason)(
            batch_df, label
        )
        start_offset, end_offset = (
            json.dumps((read_checkpoint_offsets(spark, checkpoint, lag) or [{}])[0])
            for lag in (1, 0)
        )
        progress_df = batch_df.selectExpr(
            f"{literal(progress_log.read().count() + 1 if progress_log.exists() else 1)} AS batch_no",
            f"{literal(start_offset)} AS start_offset",
            f"{literal(end_offset)} AS end_offset",
            "count(*) AS row_count",
            f"count({reject_reason}) AS rejected_rows",
        ).withColumn("live_rows", target.read().selectExpr("count(*)").scalar())
        # Spark starts a stream with an empty batch if there is nothing to read; don't log it.
        progress_log.append(progress_df.limit(int(start_offset != end_offset)), label)

    catch_up(
        _read_change_stream(
            connection,
            TableSpec(table_name),
            connection.describe(table_name),
            checkpoint,
        ),
        process_batch,
        checkpoint,
    )
    return progress_log


def _load_snapshot(source: Source, config: Row, spec: TableSpec, path: str) -> Table:
    table_cls = SnapshotHistoryTable if config.scd == "SCD_TYPE_2" else SnapshotTable
    target = table_cls(source.spark, path, config.key_columns)
    version = (target.last_version() or 0) + 1
    handler = _with_required_check(
        lambda snapshot_df, _label: target.apply(snapshot_df, version),
        target,
        required=[],
    )
    handler(source.read(spec.table_name, **spec.options), str(version))
    return target


def _ingest_stream(
    source: Source, config: Row, spec: TableSpec, info: TableInfo, path: str
) -> Table:
    changes_df = _read_change_stream(
        source, spec, info._replace(mode=config.mode), f"{path}/_checkpoint"
    )
    if config.mode == Mode.APPEND:
        target = Table(source.spark, path)
        changes_df = (
            build_change_feed(changes_df).filter(f"NOT {IS_DELETE}").drop(IS_DELETE)
        )
        handler = _with_required_check(target.append, target, required=[])
    else:
        table_cls = HistoryTable if config.scd == "SCD_TYPE_2" else CurrentTable
        target = table_cls(
            source.spark,
            path,
            config.key_columns,
            config.sequence_column,
            spec.tie_break,
        )
        handler = _with_required_check(
            target.merge, target, required=[*config.key_columns, config.sequence_column]
        )
    if changes_df.isStreaming:
        catch_up(changes_df, handler, f"{path}/_checkpoint")
    else:
        handler(changes_df, "")
    return target


def _read_change_stream(
    source: Source, spec: TableSpec, info: TableInfo, checkpoint: str
) -> DataFrame:
    """Read a table's upserts and tombstones as a single stream that resumes from ``checkpoint``."""
    offsets = iter(read_checkpoint_offsets(source.spark, checkpoint))
    changes_df = source.stream(spec.table_name, next(offsets, None), **spec.options)
    if info.delete_flag:
        return changes_df.withColumnRenamed(info.delete_flag, IS_DELETE)
    if info.mode != Mode.CDC_WITH_DELETES:
        return changes_df
    return build_change_feed(
        changes_df,
        source.stream(
            spec.table_name, next(offsets, None), **spec.options, deletes="true"
        ),
    )


def _with_required_check(
    write: BatchHandler, target: Table, required: Sequence[str]
) -> BatchHandler:
    def write_valid_rows(valid_df: DataFrame, label: str) -> None:
        write(valid_df.drop(BAD_FIELDS), label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        reject_reason = missing_field_reason(required)
        if BAD_FIELDS in batch_df.columns:
            reject_reason = (
                f"coalesce({invalid_values_reason(BAD_FIELDS)}, {reject_reason})"
            )
        # Materialize the batch first so that repeated reads don't call the service again.
        with_quarantine(write_valid_rows, get_quarantine_table(target), reject_reason)(
            materialize(batch_df, "fetched"), label
        )

    return process_batch
