"""Entry points for syncing all configured tables from a generic JSON feed or from the services defined in packs.

Every configuration is validated before anything is written, and an invalid one does not block the others. Each
destination has its own checkpoint and quarantine, so one added later is backfilled from the start, and
any Spark query can read it by its :func:`~sluiceway.tables.view_name`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DataType, StructType

from sluiceway.functions.fields import to_nested_ddl
from sluiceway.functions.sql import literal, is_in, quote_path
from sluiceway.operators.changes import keep_last
from sluiceway.operators.reshape import aggregate, union_all
from sluiceway.plans.catalog import (
    TableSpec,
    build_catalog,
    collect_configs,
    get_fields,
    resolve_catalog,
)
from sluiceway.plans.service import Derived, Service
from sluiceway.plans.sync import Sync, split_by_run, to_folder_name
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.session import cached, empty_frame, run_concurrently
from sluiceway.sources.landing import Landing
from sluiceway.sources.records import feed_records
from sluiceway.streaming.runner import drain
from sluiceway.tables import SnapshotHistoryTable, SnapshotTable, Table, publish

# Maps a feed's non-string type names to Spark SQL types.
FEED_TYPES = {
    "integer": "bigint",
    "long": "bigint",
    "float": "double",
    "double": "double",
    "decimal": "decimal(18, 2)",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "binary": "binary",
    "array": "array<string>",
    "map": "map<string, string>",
    "variant": "variant",
}

_SUMMARY_SCHEMA = "spec_id bigint, destination string, mode string, problem string, current_rows bigint, rejected_rows bigint"


@dataclass(frozen=True)
class Destination:
    """The result for one configuration: a ``table`` and its ``quarantine``, or a validation error in ``problem``."""

    spec_id: int
    name: str
    mode: str
    problem: str | None = None
    table: Table | None = None
    quarantine: Table | None = None
    has_history: bool = False

    def read(self) -> DataFrame:
        """Return the destination's rows, including all versions for SCD type 2."""
        if self.table is None:
            raise ValueError(f"configuration {self.spec_id} is invalid: {self.problem}")
        return self.table.read()

    def current(self) -> DataFrame:
        """Return the destination's current rows."""
        return (
            self.read().filter("valid_to IS NULL") if self.has_history else self.read()
        )


def ingest(
    catalog: DataFrame, source_name: str, feed: DataFrame, stream: DataFrame, root: str
) -> list[Destination]:
    """Sync all of a feed's configured tables under ``root``. Call again to bring them up to date.

    :param feed: the landed feed, from which snapshot tables load their latest run.
    :param stream: the same feed as a streaming DataFrame, used for all other tables.
    """
    spark = catalog.sparkSession

    def sync_table(config: Row, name: str) -> Destination:
        table = _build_source_table(config, name)
        sync = Sync(
            spark, root, [table], quarantine=f"_quarantine_{to_folder_name(name)}"
        )
        if table.mode is Mode.SNAPSHOT:
            _load_latest_run(sync, feed, config)
        else:
            sync.follow(_get_feed_records(stream, config))
        return Destination(
            config.spec_id,
            name,
            table.mode,
            None,
            sync.targets[name],
            sync.quarantine,
            table.history,
        )

    configs = collect_configs(resolve_catalog(catalog), source_name)
    return _validate_and_sync(
        spark,
        configs,
        lambda config: config.problem or _validate_declared_fields(config),
        sync_table,
    )


def ingest_services(
    landing: Landing,
    services: Mapping[str, Service],
    root: str,
    specs: Sequence[TableSpec] | None = None,
) -> list[Destination]:
    """Sync the services' paginated, exported and derived tables, each to its own folder under ``root``.

    A table's keys, cursor and mode come from its pack unless the caller overrides them.

    :param specs: the tables to sync; defaults to those listed for these services in the landed catalog.
    """
    spark = landing.spark

    def find_table(config: Row) -> SourceTable | None:
        service = services.get(config.source_name)
        options = specs[config.spec_id].options if specs else {}
        return service and _find_source_table(service, config, options)

    def sync_table(config: Row, name: str) -> Destination:
        service = services[config.source_name]
        folder = f"{root}/{to_folder_name(name)}"
        table = replace(_apply_overrides(find_table(config), config), name=name)
        if derived := next(
            (
                candidate
                for candidate in service.derived
                if candidate.table.name == config.table_name
            ),
            None,
        ):
            target = _sync_derived(landing, derived, table, folder)
        else:
            target = service.sync(landing, folder, table).targets[name]
        quarantine = Table(spark, f"{folder}/_quarantine")
        return Destination(
            config.spec_id, name, table.mode, None, target, quarantine, table.history
        )

    if specs is None:
        catalog = landing.read("sync_tables").filter(is_in("source_name", services))
    else:
        catalog = build_catalog(spark, specs)
    return _validate_and_sync(
        spark,
        collect_configs(resolve_catalog(catalog)),
        lambda config: _validate_table_config(find_table(config), config),
        sync_table,
    )


def ingest_tables(
    records: DataFrame, tables: Sequence[SourceTable], root: str | None
) -> Sync:
    """Ingest a stream's available records into tables declared in code, and publish each under its name."""
    sync = Sync(records.sparkSession, root, tables)
    sync.follow(records)
    for name, target in sync.targets.items():
        publish(target, name)
    return sync


def ingest_with_schema_evolution(
    records: DataFrame, discover: Callable[[int], SourceTable], root: str
) -> None:
    """Ingest a stream's available records into a table, calling ``discover`` to get its schema for each sync run.

    Added columns are null in earlier rows. Columns that a run drops are retained and are null in that run's rows.
    Earlier runs are never re-read or rewritten. The table's name, keys, cursor and column types must not change.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            for run_id, run_df, run_label in split_by_run(batch_df, label):
                Sync(batch_df.sparkSession, root, [discover(run_id or 0)]).apply(
                    run_df, run_label
                )

    drain(records, process_batch, f"{root}/_checkpoint")


def summarize(spark: SparkSession, destinations: list[Destination]) -> DataFrame:
    """Return each configuration's destination and mode, with its current and rejected row counts or its ``problem``."""
    group_columns = ["spec_id", "destination", "mode", "problem"]
    input_dfs = [empty_frame(spark, _SUMMARY_SCHEMA)]
    for destination in destinations:
        values = (
            destination.spec_id,
            destination.name,
            destination.mode,
            destination.problem,
        )
        group_exprs = [
            f"{literal(value)} AS {name}" for name, value in zip(group_columns, values)
        ]
        if destination.problem:
            input_dfs.append(spark.sql(f"SELECT {', '.join(group_exprs)}"))
            continue
        input_dfs.append(
            spark.sql(
                f"SELECT {', '.join(group_exprs)}, 0L AS current_rows, 0L AS rejected_rows"
            )
        )
        input_dfs.append(
            destination.current().selectExpr(*group_exprs, "1L AS current_rows")
        )
        input_dfs.append(
            destination.quarantine.read().selectExpr(
                *group_exprs, "1L AS rejected_rows"
            )
        )
    return aggregate(
        union_all(input_dfs),
        group_columns,
        {name: f"sum({name})" for name in ("current_rows", "rejected_rows")},
    )


def _validate_and_sync(
    spark: SparkSession,
    configs: Sequence[Row],
    validate: Callable[[Row], str | None],
    sync_table: Callable[[Row, str], Destination],
) -> list[Destination]:
    """Validate all configurations, then sync and publish the valid ones concurrently."""

    def sync_and_publish(config: Row, name: str) -> Destination:
        destination = sync_table(config, name)
        if destination.table.exists():
            publish(destination.table, name)
        return destination

    invalid_destinations, jobs = [], {}
    for config in configs:
        if error := validate(config):
            invalid_destinations.append(
                Destination(config.spec_id, config.destination, config.mode, error)
            )
        else:
            # On a name collision, the first valid configuration keeps the name; the others get a spec_id suffix.
            name = (
                f"{config.destination}__{config.spec_id}"
                if config.destination in jobs
                else config.destination
            )
            jobs[name] = partial(sync_and_publish, config, name)
    return sorted(
        [*invalid_destinations, *run_concurrently(spark, jobs.values())],
        key=lambda destination: destination.spec_id,
    )


def _find_source_table(
    service: Service, config: Row, options: Mapping[str, str]
) -> SourceTable | None:
    if service.discover and get_fields(config):
        return service.discover(
            config.table_name,
            get_fields(config),
            [key for key in config.primary_keys or [] if key],
        )
    matching_table = next(
        (
            table
            for table in service.offered()
            if config.table_name in (table.name, table.endpoint)
        ),
        None,
    )
    return matching_table or (
        service.declare and service.declare(config.table_name, options)
    )


def _validate_table_config(table: SourceTable | None, config: Row) -> str | None:
    override_fields = [
        path for path in (*(config.key_override or ()), config.sequence_by) if path
    ]
    if config.problem == "bad_scd":
        return config.problem
    if table is None:
        return "unknown_table"
    if not all(_has_field(table.schema, path) for path in override_fields):
        return "undeclared_field"
    tombstones = None if config.scd == "APPEND_ONLY" else table.deletes
    if tombstones and not all(
        _has_field(tombstones.schema, path) for path in override_fields
    ):
        return "tombstones_lack_field"
    # A reshaped snapshot no longer contains the key of its source records.
    if table.derive and (override_fields or config.scd != "SCD_TYPE_1"):
        return "unsupported_override"
    return None


def _sync_derived(
    landing: Landing, derived: Derived, requested_table: SourceTable, folder: str
) -> Table:
    """Sync a derived table. If its pack's settings are overridden, each call loads its rows as a new full extract."""
    base_table = derived.sync(landing, folder)
    path = f"{folder}/extracts"
    if replace(requested_table, name=derived.table.name) == derived.table:
        return base_table
    if requested_table.mode is Mode.APPEND:
        target = Table(landing.spark, path)
        target.append(base_table.read(), f"extract.{base_table.commits()[-1].version}")
        return target
    target = (SnapshotHistoryTable if requested_table.history else SnapshotTable)(
        landing.spark, path, requested_table.keys
    )
    order_by = [
        quote_path(column)
        for column in (requested_table.cursor, *derived.table.keys)
        if column
    ]
    target.apply(
        keep_last(base_table.read(), requested_table.keys, order_by),
        base_table.commits()[-1].version + 1,
        allow_empty=True,
    )
    return target


def _apply_overrides(table: SourceTable, config: Row) -> SourceTable:
    if config.scd == "APPEND_ONLY":
        return table.as_log()
    keys = tuple(config.key_override or table.keys)
    cursor = config.sequence_by or table.cursor
    return replace(
        table,
        keys=keys,
        cursor=cursor,
        history=config.scd == "SCD_TYPE_2" and table.mode is not Mode.APPEND,
    )


def _has_field(data_type: DataType, path: str) -> bool:
    name, _, nested_path = path.partition(".")
    if not isinstance(data_type, StructType) or name not in data_type.names:
        return False
    return not nested_path or _has_field(data_type[name].dataType, nested_path)


def _validate_declared_fields(config: Row) -> str | None:
    required_fields = [] if config.mode == Mode.APPEND else list(config.key_columns)
    required_fields += [config.sequence_column] if config.mode.startswith("cdc") else []
    return (
        "undeclared_field"
        if set(required_fields) - {field.name for field in get_fields(config)}
        else None
    )


def _build_source_table(config: Row, name: str) -> SourceTable:
    mode = Mode(config.mode)
    cursor = config.sequence_column if mode.startswith("cdc") else None
    return SourceTable(
        name,
        to_nested_ddl(get_fields(config), FEED_TYPES),
        () if mode is Mode.APPEND else tuple(dict.fromkeys(config.key_columns)),
        cursor,
        mode,
        history=config.scd == "SCD_TYPE_2" and mode is not Mode.APPEND,
        endpoint=config.table_name,
        required=(cursor,) if cursor else (),
        strict=True,
    )


def _get_feed_records(feed: DataFrame, config: Row) -> DataFrame:
    table_feed = feed.filter(f"table_name = {literal(config.table_name)}")
    return feed_records(
        table_feed
        if config.mode == Mode.CDC_WITH_DELETES
        else table_feed.filter("NOT is_delete")
    )


def _load_latest_run(sync: Sync, feed: DataFrame, config: Row) -> None:
    (latest_run,) = (
        feed.filter(f"table_name = {literal(config.table_name)}")
        .selectExpr("coalesce(max(sync_run), 0)")
        .first()
    )
    snapshot_df = _get_feed_records(
        feed.filter(f"sync_run = {literal(latest_run)}"), config
    )
    # Spark shares a cache between identical plans; the spec id stops one destination from unpersisting another's.
    sync.load_listings(
        snapshot_df.selectExpr("*", f"{literal(config.spec_id)} AS _spec_id"),
        {config.table_name: latest_run},
    )
