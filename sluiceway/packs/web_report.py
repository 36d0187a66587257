"""Web analytics source: pre-aggregated reports delivered as column headers and positional rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from sluiceway.functions import text
from sluiceway.functions.json import Json
from sluiceway.functions.sql import literal, is_in, quote
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.plans.readers import computed, from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.pages import BODY, Envelope

# Dimensions formatted as YYYYMMDD, and metric types with integer values.
DATE_DIMENSIONS = ("date", "firstSessionDate")
INTEGER_METRIC_TYPES = ("TYPE_INTEGER", "TYPE_MILLISECONDS")

_HEADERS = "array<struct<name string, type string>>"


def report_table(
    name: str, dimensions: Sequence[str], metrics: Mapping[str, str | None]
) -> SourceTable:
    """Build a report table for all properties, keyed by property and dimensions. Null is a distinct key value.

    With a ``date`` dimension, re-ingesting a day overwrites its metrics. Without one, each run replaces
    the table with a full snapshot.

    :param metrics: maps each metric to the header type that determines its column type, regardless of page headers.
        A metric with no declared type is stored as a double, and each cell is parsed using its page's header type.
        Each row stores its page's header types in ``metric_types``.
    """
    if not metrics:
        raise ValueError("a report needs at least one metric")
    columns = ["property_id string", "metric_types map<string, string>"]
    metric_types_reader = computed(
        "map_from_entries(filter(_metric_headers, header -> header.name IS NOT NULL))"
    )
    sources = {"property_id": from_scope(), "metric_types": metric_types_reader}
    for column in (*dimensions, *metrics):
        if column in metrics:
            kind = "metric"
            sql_type = "bigint" if metrics[column] in INTEGER_METRIC_TYPES else "double"
        else:
            kind = "dimension"
            sql_type = "date" if column in DATE_DIMENSIONS else "string"
        columns.append(f"{quote(column)} {sql_type}")
        sources[column] = _cell_reader(
            kind, column, None if kind == "metric" and not metrics[column] else sql_type
        )
    has_date_dimension = "date" in dimensions
    return SourceTable(
        name,
        ", ".join(columns),
        ("property_id", *dimensions),
        mode=Mode.CDC if has_date_dimension else Mode.SNAPSHOT,
        rules=MappingRules(sources),
        required=("date",) if has_date_dimension else (),
    )


def _parse_compact_date(value: str) -> str:
    digits = text.extract_group(value, r"(\d{8})")
    return text.to_date(f"regexp_replace({digits}, '(....)(..)(..)', '$1-$2-$3')")


_PARSERS = {
    "string": str,
    "date": _parse_compact_date,
    "bigint": text.to_whole_number,
    "double": text.to_double,
}


def _cell_reader(kind: str, name: str, sql_type: str | None) -> FieldReader:
    """Build a reader that looks up a dimension or metric by its position in the headers of the row's page."""

    def read(row: Json, _convert: Converter) -> str:
        position = f"int(array_position(_{kind}_headers.name, {literal(name)})) - 1"
        cell = Json(f"get({row[f'{kind}Values'].as_list()}, {position})")[
            "value"
        ].text()
        if sql_type:
            return _PARSERS[sql_type](cell)
        is_integer = is_in(
            f"get(_metric_headers, {position}).type", INTEGER_METRIC_TYPES
        )
        return f"IF({is_integer}, double({text.to_whole_number(cell)}), {text.to_double(cell)})"

    return read


def _report_table_from_options(
    name: str, options: Mapping[str, str]
) -> SourceTable | None:
    """Build a report table from the comma-separated ``dimensions`` and ``metrics`` options.

    Each metric has the form ``name[:type]``. Return ``None`` if no metrics are given.
    """
    dimensions, metrics = (
        options.get(key, "").replace(",", " ").split()
        for key in ("dimensions", "metrics")
    )
    metric_types = {
        metric: type_name or None
        for metric, _, type_name in (spec.partition(":") for spec in metrics)
    }
    return report_table(name, dimensions, metric_types) if metric_types else None


SERVICE = Service(
    "web_report",
    Envelope(
        BODY["rows"].elements(),
        context={
            f"_{kind}_headers": BODY[f"{kind}Headers"].cast(_HEADERS)
            for kind in ("dimension", "metric")
        },
    ),
    declare=_report_table_from_options,
)
