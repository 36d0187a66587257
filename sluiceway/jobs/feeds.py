"""Jobs that cast, validate and sync tables from a generic JSON feed."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, size, split, struct, when

from sluiceway.functions.fields import Field
from sluiceway.functions.json import Json
from sluiceway.functions.sql import literal, is_in
from sluiceway.operators import audit
from sluiceway.operators.conform import BAD_FIELDS, MappingRules, cast_variant, conform
from sluiceway.operators.ordered import as_of_join
from sluiceway.operators.reshape import evaluate_once, union_all
from sluiceway.plans import catalog
from sluiceway.plans.ingest import (
    ingest_with_schema_evolution,
    ingest,
    ingest_tables,
    summarize,
)
from sluiceway.plans.readers import computed
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.session import empty_frame, new_work_folder
from sluiceway.sources.connector import Connection
from sluiceway.sources.landing import Landing
from sluiceway.sources.records import RECORD, feed_records
from sluiceway.sources.replay import FeedConnector
from sluiceway.tables import Table, open_table

USERS = SourceTable(
    "users",
    "user_id string, email string, display_name string, status string, updated_at timestamp",
    keys=("user_id",),
    cursor="updated_at",
    strict=True,
)
ORDERS = SourceTable(
    "orders",
    "order_id string NOT NULL, user_id string, amount double, status string, updated_at timestamp",
    keys=("order_id",),
    cursor="updated_at",
    mode=Mode.CDC_WITH_DELETES,
    strict=True,
)
METRICS = SourceTable(
    "metrics",
    """metric_id string, name string, value struct<count bigint, label string, measure double>, host string,
    updated_at timestamp""",
    keys=("metric_id",),
    cursor="updated_at",
    history=True,
    strict=True,
)
EVENTS = SourceTable(
    "events",
    "event_id string NOT NULL, event_type string, user_id string, payload string, created_at timestamp",
    mode=Mode.APPEND,
    strict=True,
)


def ingest_configured_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync all tables configured for the shop connection and return each table's mode and row counts."""
    landing = Landing(spark, data_dir)
    batch_df = landing.read("feed_records")
    stream_df = landing.stream("feed_records")
    destinations = ingest(
        landing.read("sync_tables"),
        "shop",
        batch_df,
        stream_df,
        out or new_work_folder(spark, "shop"),
    )
    return summarize(spark, destinations).drop("destination", "problem")


def ingest_and_query_by_name(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync orders and user history to catalog tables, then as-of join current orders to users on ``updated_at``."""
    feed_df = Landing(spark, data_dir).stream("feed_records")
    records_df = feed_records(
        feed_df.filter(
            "table_name = 'orders' OR (table_name = 'users' AND NOT is_delete)"
        )
    )
    tables = [
        replace(ORDERS, name="spark_catalog.sales.orders"),
        replace(USERS, name="buyer_history", history=True),
    ]
    ingest_tables(records_df, tables, out)

    orders_df = spark.table("spark_catalog.sales.orders").select(
        "order_id", "user_id", "amount", "updated_at"
    )
    buyers_df = spark.table("buyer_history").selectExpr(
        "user_id",
        "email AS user_email",
        "status AS user_status",
        "valid_from AS user_valid_from",
    )
    return as_of_join(
        orders_df, buyers_df, ["user_id"], "updated_at", "user_valid_from"
    )


def ingest_schema_change(
    spark: SparkSession, data_dir: str, out: str | None = None, change_run: int = 4
) -> DataFrame:
    """Sync users with schema evolution: from run ``change_run`` onward, the source drops one field and adds two."""
    common_ddl = "user_id string, email string, updated_at timestamp, sync_run bigint"
    dropped_ddl = "display_name string"
    added_ddl = "plan string, address struct<city string>"

    def discover_table(run: int) -> SourceTable:
        columns = f"{common_ddl}, {added_ddl if run >= change_run else dropped_ddl}"
        return replace(
            USERS, columns=columns, rules=MappingRules({"sync_run": computed("_run")})
        )

    output_dir = out or new_work_folder(spark, "users")
    ingest_with_schema_evolution(
        feed_records(_read_feed_records(Landing(spark, data_dir), USERS)),
        discover_table,
        output_dir,
    )
    full_schema_df = empty_frame(spark, f"{common_ddl}, {dropped_ddl}, {added_ddl}")
    return union_all(
        [full_schema_df, open_table(spark, f"{output_dir}/{USERS.name}").read()]
    ).selectExpr(
        "user_id",
        "email",
        "display_name",
        "updated_at",
        "plan",
        "address.city AS address_city",
        "sync_run",
    )


def ingest_users_latest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a stream of raw JSON changes into the users table, keeping the latest record per user."""
    users_df = _follow(
        spark, USERS, _read_feed_records(Landing(spark, data_dir), USERS), out
    )
    return users_df.selectExpr(*USERS.schema.names, "_landing_id AS record_id")


def ingest_orders_with_deletes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply upsert and tombstone streams to the orders table, tracking a separate offset for each stream."""
    landing = Landing(spark, data_dir)
    changes_df = _read_feed_records(landing, ORDERS).unionByName(
        _read_feed_records(landing, ORDERS, tombstones=True)
    )
    return _follow(spark, ORDERS, changes_df, out).selectExpr(
        *ORDERS.schema.names, "_landing_id AS record_id"
    )


def ingest_metrics_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history of nested metrics; a late-arriving record splits the validity interval it falls in."""
    history_df = _follow(
        spark, METRICS, _read_feed_records(Landing(spark, data_dir), METRICS), out
    )
    value_exprs = (
        f"value.{field} AS value_{field}" for field in ("count", "label", "measure")
    )
    return history_df.selectExpr(
        "metric_id", "valid_from", "valid_to", "name", "host", *value_exprs
    )


def ingest_events_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append a raw JSON event stream to a typed table, writing each landed record exactly once."""
    events_df = _follow(
        spark, EVENTS, _read_feed_records(Landing(spark, data_dir), EVENTS), out
    )
    return events_df.selectExpr(
        "_landing_id AS record_id",
        "event_id",
        "event_type",
        "user_id",
        "payload AS event_payload",
        "created_at",
    )


def custom_source_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dispatched orders in parallel through a registered connector and cast them to the orders schema."""
    path = Landing(spark, data_dir).path("feed_records")
    schemas_json = json.dumps(
        {table.name: table.columns for table in (USERS, ORDERS, METRICS, EVENTS)}
    )
    connection = Connection(
        spark, "landed_feed", FeedConnector, location=path, tables=schemas_json
    )
    orders_df = connection.read(
        "orders", where=json.dumps({"status": "dispatched"})
    ).filter(f"size({BAD_FIELDS}) = 0")
    return orders_df.select("record_id", "order_id", "user_id", "amount", "updated_at")


def conform_scalar_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast invoice fields to scalar types, listing the fields that fail to cast in each row."""
    schema = """invoice_id string, quantity bigint, total decimal(18, 2), rate double, paid boolean, due_date date,
        issued_at timestamp"""
    typed_df = conform(
        _read_invoices(spark, data_dir), "payload", schema, keep=["record_id"]
    )
    return typed_df.withColumnRenamed(BAD_FIELDS, "bad_fields")


def conform_nested_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast invoice fields to binary, array, map, variant and custom types, listing each row's cast failures."""
    schema = """signature binary, line_counts array<bigint>, fees map<string, double>, extra variant,
        location struct<latitude double, longitude double>"""
    typed_df = conform(
        _read_invoices(spark, data_dir),
        "payload",
        schema,
        keep=["record_id"],
        converters={"location": _parse_geo_point},
    )
    return typed_df.selectExpr(
        "record_id",
        "signature",
        "line_counts",
        "fees",
        f"{Json('extra')['channel'].text()} AS extra_channel",
        "location.latitude",
        "location.longitude",
        f"{BAD_FIELDS} AS bad_fields",
    )


def validate_feed_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate required fields and keys, write clean and quarantine partitions, and return the validation errors."""
    landing = Landing(spark, data_dir)
    declared_schemas = _get_declared_schemas(landing)
    when_clauses = "".join(
        f"WHEN _endpoint = {literal(name)} THEN {audit.validate_record(RECORD, '_is_delete', fields, keys)} "
        for name, (fields, keys) in declared_schemas.items()
    )
    problems_expr = f"CASE {when_clauses} WHEN true THEN {audit.NO_PROBLEMS} END"
    source_columns = [
        "_landing_id AS record_id",
        "_endpoint AS table_name",
        "_is_delete AS is_delete",
    ]
    source_columns += ["_run AS sync_run", "_landed_at AS landed_at", "_raw AS payload"]
    validated_df = evaluate_once(
        feed_records(landing.read("feed_records")),
        {"problems": problems_expr},
        source_columns,
    )

    table = Table(
        spark, out or new_work_folder(spark, "validated-feed"), split_by="verdict"
    )
    table.replace(
        validated_df.selectExpr(
            "*", "IF(size(problems) = 0, 'clean', 'quarantine') AS verdict"
        )
    )
    return (
        table.read()
        .filter("verdict = 'quarantine'")
        .selectExpr("record_id", "inline(problems)", "table_name")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing the field paths observed across landed records with the declared schemas."""
    landing = Landing(spark, data_dir)
    declared_schemas = {
        name: fields for name, (fields, _) in _get_declared_schemas(landing).items()
    }
    records_df = feed_records(
        landing.read("feed_records").filter(is_in("table_name", declared_schemas))
    )
    return audit.detect_schema_drift(records_df, "_endpoint", RECORD, declared_schemas)


def table_catalog_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each configured table's effective mode, keys, sequence column and destination, flagging invalid configs."""
    resolved_df = catalog.resolve_catalog(Landing(spark, data_dir).read("sync_tables"))
    return resolved_df.select(
        "spec_id",
        "destination",
        "mode",
        "scd",
        "key_columns",
        "sequence_column",
        "problem",
    )


def _read_feed_records(
    landing: Landing, table: SourceTable, tombstones: bool = False
) -> DataFrame:
    records_df = landing.stream("feed_records").filter(
        f"table_name = {literal(table.name)}"
    )
    return records_df.filter("is_delete" if tombstones else "NOT is_delete")


def _follow(
    spark: SparkSession, table: SourceTable, feed_df: DataFrame, out: str | None
) -> DataFrame:
    sync = Sync(spark, out or new_work_folder(spark, table.name), [table])
    sync.follow(feed_records(feed_df))
    return sync.read(table.name)


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Landing(spark, data_dir).read("feed_records").filter("table_name = 'invoices'")
    )


def _parse_geo_point(value: Column) -> Column:
    """Parse a string of two comma-separated numbers into a (latitude, longitude) struct."""
    coordinates = cast_variant(
        split(cast_variant(value, "string"), ",").cast("variant"), "array<double>"
    )
    is_point = (size(coordinates) == 2) & (size(array_compact(coordinates)) == 2)
    return when(is_point, struct(coordinates[0], coordinates[1]))


def _get_declared_schemas(landing: Landing) -> dict[str, tuple[list[Field], list[str]]]:
    """Return the fields and primary keys of each table that declares a field list."""
    return {
        name: (
            catalog.get_fields(config),
            [key for key in config.primary_keys or [] if key is not None],
        )
        for name, config in catalog.get_configs_by_table(
            landing.read("sync_tables")
        ).items()
        if config.field_list is not None
    }
