"""The common record schema that API pages, export files and feeds are normalized to before a sync.

A records DataFrame has one row per record, plus one per unreadable page, file or line:

``_endpoint``    the endpoint, file kind or feed table
``_scope``       the parent IDs of the request, joined by ``/``
``_run``         the sync run
``_landing_id``  the ID of the page, file or feed row; increases in arrival order
``_position``    the record's position within that input, one index per nesting level
``_landed_at``   the fetch timestamp
``_is_delete``   whether the record is a tombstone
``_record``      the parsed record
``_problem``     the error reason if there is no usable record, otherwise null
``_raw``         the raw input text, if available
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json, exceeds_parser_limits, parse
from sluiceway.functions.sql import literal
from sluiceway.operators.reshape import evaluate_once, with_columns

RECORD = Json("_record")
ORIGIN_COLUMNS = (
    "_endpoint",
    "_scope",
    "_run",
    "_landing_id",
    "_landed_at",
    "_is_delete",
)
LANDING_ORDER = ("_landing_id", "_position")

HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
PARSER_LIMIT = "parser_limit"
NOT_OBJECT = "not_object"
UNLISTED_PARENT = "unlisted_parent"

_QUARANTINE_COLUMN_MAP = {
    "_endpoint": "endpoint",
    "_scope": "parent_path",
    "_run": "sync_run",
    "_landing_id": "landing_id",
    "_position": "position",
    "_landed_at": "landed_at",
    "_is_delete": "is_delete",
}


def parse_error_reason(json_expr: str) -> str:
    """Return a SQL expression for the reason a JSON string failed to parse."""
    return f"IF({exceeds_parser_limits(json_expr)}, '{PARSER_LIMIT}', '{INVALID_JSON}')"


def parse_raw(raw_df: DataFrame) -> DataFrame:
    """Parse ``_raw`` into ``_record``, recording errors in ``_problem``. Expects all other record columns."""
    parsed_df = evaluate_once(
        raw_df, {"_record": f"CASE WHEN _problem IS NULL THEN {parse('_raw')} END"}
    )
    error_expr = f"IF({RECORD.is_object()}, NULL, IF(_record IS NULL, {parse_error_reason('_raw')}, '{NOT_OBJECT}'))"
    return with_columns(parsed_df, {"_problem": f"coalesce(_problem, {error_expr})"})


def feed_records(feed_df: DataFrame) -> DataFrame:
    """Convert a generic feed, which has one JSON payload per row, to records."""
    return parse_raw(
        feed_df.selectExpr(
            "table_name AS _endpoint",
            "string(NULL) AS _scope",
            "sync_run AS _run",
            "record_id AS _landing_id",
            "landed_at AS _landed_at",
            "is_delete AS _is_delete",
            "array(0) AS _position",
            "string(NULL) AS _problem",
            "payload AS _raw",
        )
    )


def to_quarantine_rows(
    records_df: DataFrame, table_name: str, *extra_columns: str
) -> DataFrame:
    """Convert a table's rejected records to the quarantine schema, appending any ``extra_columns``."""
    return records_df.selectExpr(
        f"{literal(table_name)} AS table_name",
        *(f"{column} AS {alias}" for column, alias in _QUARANTINE_COLUMN_MAP.items()),
        "_problem AS reason",
        "coalesce(_raw, to_json(_record)) AS payload",
        *extra_columns,
    )


def from_quarantine_rows(quarantine_df: DataFrame) -> DataFrame:
    """Convert quarantined rows back to records for reprocessing."""
    metadata_exprs = (
        f"{alias} AS {column}" for column, alias in _QUARANTINE_COLUMN_MAP.items()
    )
    return parse_raw(
        quarantine_df.selectExpr(
            *metadata_exprs, "string(NULL) AS _problem", "payload AS _raw"
        )
    )


def explode_nested_records(
    df: DataFrame, children_expr: str, parent_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode each record into its nested child records. Error rows pass through.

    :param children_expr: SQL expression for an array of variants, computed from ``_record``.
    :param parent_columns: columns to compute on the parent and copy to each child.
    """
    parents_df = evaluate_once(df, parent_columns or {})
    passthrough_columns = [name for name in parents_df.columns if name != "_record"]
    exploded_df = parents_df.selectExpr(
        *passthrough_columns,
        f"posexplode_outer(CASE WHEN _problem IS NULL THEN {children_expr} END) AS (_index, _child)",
    ).filter("_index IS NOT NULL OR _problem IS NOT NULL")
    indexed_df = with_columns(
        exploded_df,
        {"_position": "IF(_index IS NULL, _position, array_append(_position, _index))"},
    )
    return indexed_df.withColumnRenamed("_child", "_record").drop("_index")
