"""Extract records from the response envelopes of landed API pages and detect failed fetches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json, parse
from sluiceway.functions.sql import alias_exprs, sql_lambda, literal, is_in
from sluiceway.operators.reshape import aggregate, evaluate_once
from sluiceway.sources.records import (
    HTTP_ERROR,
    NOT_OBJECT,
    ORIGIN_COLUMNS,
    parse_error_reason,
)

BODY = Json("_body")
IS_GOOD_PAGE = "_body IS NOT NULL"


@dataclass(frozen=True)
class Envelope:
    """Locates the records in an API response. Expressions can reference the parsed ``_body`` and ``endpoint``.

    :param records: default expression for the record array, used for endpoints without an override.
    :param lists: per-endpoint overrides of the record array expression.
    :param singles: JSON path of the record, for each endpoint that returns exactly one record per page.
    :param context: page-level columns to attach to every record.
    :param texts: the same records as an array of raw JSON strings, for when the original formatting matters.
    :param body: expression for the text to parse, for APIs whose responses need preprocessing.
    """

    records: str = BODY.elements()
    lists: Mapping[str, str] = field(default_factory=dict)
    singles: Mapping[str, Json] = field(default_factory=dict)
    context: Mapping[str, str] = field(default_factory=dict)
    texts: str | None = None
    body: str = "body"

    def record_list(self) -> str:
        """Return a SQL expression for the page's records as an array of variants, null if the array is missing."""
        overrides = {
            **self.lists,
            **{name: f"array({path.variant()})" for name, path in self.singles.items()},
        }
        branches = " ".join(
            f"WHEN {literal(name)} THEN {expr}" for name, expr in overrides.items()
        )
        return (
            f"CASE endpoint {branches} ELSE {self.records} END"
            if overrides
            else self.records
        )

    def record_count(self) -> str:
        """Return a SQL expression for the number of records in a valid page."""
        objects_expr = f"filter({self.record_list()}, {sql_lambda(lambda entry: Json(entry).is_object())})"
        return f"IF({is_in('endpoint', self.singles)}, 1, coalesce(array_size({objects_expr}), 0))"


def parse_pages(pages_df: DataFrame, body_expr: str = "body") -> DataFrame:
    """Add the parsed body as ``_body``. It is null unless the page is valid: HTTP 200 with parseable JSON."""
    return evaluate_once(
        pages_df, {"_body": f"CASE WHEN http_status = 200 THEN {parse(body_expr)} END"}
    )


def page_records(pages_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Extract records from one API's pages, in the schema described in :mod:`sluiceway.sources.records`."""
    parsed_df = evaluate_once(parse_pages(pages_df, envelope.body), envelope.context)
    error_expr = f"IF(http_status = 200, {parse_error_reason('body')}, '{HTTP_ERROR}')"
    page_columns = {
        "_endpoint": "endpoint",
        "_scope": "parent_path",
        "_run": "sync_run",
        "_landing_id": "page_id",
        "_landed_at": "fetched_at",
        "_is_delete": "false",
        "_problem": f"IF({IS_GOOD_PAGE}, NULL, {error_expr})",
        "_raw": f"IF({IS_GOOD_PAGE}, NULL, body)",
        "record": f"CASE WHEN {IS_GOOD_PAGE} THEN {envelope.record_list()} END",
        "text": f"coalesce({envelope.texts or 'NULL'}, CAST(array() AS array<string>))",
    }
    passthrough_columns = [*ORIGIN_COLUMNS, *envelope.context]
    projected_df = parsed_df.selectExpr(*alias_exprs(page_columns), *envelope.context)
    explode_expr = "posexplode_outer(arrays_zip(record, text)) AS (_index, _entry)"
    exploded_df = projected_df.selectExpr(
        *passthrough_columns, "_raw", "_problem", explode_expr
    )
    is_record = (
        f"{Json('_entry.record').is_object()} OR {is_in('_endpoint', envelope.singles)}"
    )
    return exploded_df.filter("_index IS NOT NULL OR _problem IS NOT NULL").selectExpr(
        *passthrough_columns,
        "array(_index) AS _position",
        "_entry.record AS _record",
        "coalesce(_entry.text, _raw) AS _raw",
        f"coalesce(_problem, IF({is_record}, NULL, '{NOT_OBJECT}')) AS _problem",
    )


def count_records(pages_df: DataFrame, envelopes: Mapping[str, Envelope]) -> DataFrame:
    """Count pages, valid pages and records per source, endpoint and run. Unknown sources report zero records."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {envelope.record_count()}"
        for name, envelope in envelopes.items()
    )
    aggs = {
        "page_count": "count(*)",
        "good_pages": f"count_if({IS_GOOD_PAGE})",
        "record_count": f"sum(IF({IS_GOOD_PAGE}, CASE source_name {branches} ELSE 0 END, 0))",
        "last_fetched_at": f"max(CASE WHEN {IS_GOOD_PAGE} THEN fetched_at END)",
    }
    return aggregate(
        parse_pages(pages_df), ["source_name", "endpoint", "sync_run"], aggs
    )


def aggregate_page_attempts(
    parsed_df: DataFrame, group_by: Sequence[str], aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate retries by ``group_by``, request and page token. ``landed`` is true if any attempt was valid."""
    return aggregate(
        parsed_df,
        [*group_by, "request_id", "page_token"],
        {"landed": f"bool_or({IS_GOOD_PAGE})", **(aggs or {})},
    )
