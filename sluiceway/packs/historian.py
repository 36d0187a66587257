"""Plant historian source: points and their recorded values, the asset model, and event frames.

Interpolated, summarised and plotted values are not fetched; :mod:`sluiceway.operators.timeseries`
computes them from the recorded values.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.functions import text
from sluiceway.functions.json import Json
from sluiceway.functions.sql import (
    sql_lambda,
    let,
    literal,
    is_in,
    struct,
    flatten_trees,
)
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.operators.ordered import with_running_total
from sluiceway.operators.reshape import aggregate, union_all
from sluiceway.plans.readers import (
    computed,
    empty_if_absent,
    first_of,
    first_non_empty_text,
    from_scope,
    pascal_case,
    raw_json_map,
)
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.large_json import parse_deep
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import (
    INVALID_JSON,
    ORIGIN_COLUMNS,
    PARSER_LIMIT,
    RECORD,
    explode_nested_records,
    parse_raw,
)

_COMMON_COLUMNS = "webid string, name string, description string, path string, links map<string, string>"
_ATTRIBUTE = "type string, default_units_name string, data_reference_plugin string, is_configuration_item boolean"

_RULES = MappingRules(
    {
        "webid": first_non_empty_text("WebId"),
        "type": first_non_empty_text("Type", "AttributeType", "ValueType"),
        "data_reference_plugin": first_non_empty_text(
            "DataReferencePlugIn", "DataReferencePlugin"
        ),
        "category_type": first_non_empty_text("CategoryType", "Type"),
        "category_names": lambda record, convert: f"coalesce({convert(record['CategoryNames'])}, array())",
        "target_element_webid": "TargetElementWebId",
        "abbreviation": first_non_empty_text("Abbreviation", "Symbol"),
        "quantity_type": first_non_empty_text("QuantityType", "Quantity"),
    },
    naming=pascal_case,
)


def _quality_flag_reader(key: str, default: bool) -> FieldReader:
    """Build a reader for a boolean quality flag. Missing values and unrecognised strings fall back to ``default``."""

    def read(reading: Json, _convert: Converter) -> str:
        def to_boolean(flag_text: str) -> str:
            return (
                f"CASE WHEN {flag_text} IS NULL THEN {reading[key].cast('boolean')}"
                f" WHEN {is_in(flag_text, text.TRUE_STRINGS)} THEN true WHEN {is_in(flag_text, text.FALSE_STRINGS)} THEN false END"
            )

        return f"coalesce({let(f'lower({text.strip(reading[key].string())})', to_boolean)}, {literal(default)})"

    return read


def _value(reading: Json, convert: Converter) -> str:
    """Read a number or numeric string, mapping boolean digital states to 1 or 0."""
    value = reading["Value"]
    return f"coalesce({convert(value)}, CASE {value.json()} WHEN 'true' THEN 1d WHEN 'false' THEN 0d END)"


def _extract_readings(streams: DataFrame) -> DataFrame:
    return explode_nested_records(
        streams,
        RECORD["Items"].as_list(),
        {"_tag": f"nullif({RECORD['WebId'].text()}, '')"},
    )


def _flatten_nodes(roots: DataFrame) -> DataFrame:
    """Flatten nested trees into one record per node, skipping the descendants of nodes without an ID."""

    def children_expr(parent: str) -> str:
        node = Json(f"{parent}._record")
        webid = node["WebId"].text()

        def child_struct(element: str, index: str) -> str:
            position = f"array_append({parent}._position, {index})"
            return struct({"_record": element, "_position": position, "_parent": webid})

        return f"CASE WHEN {webid} <> '' THEN transform({node['Elements'].as_list()}, {sql_lambda(child_struct, 2)}) END"

    root = struct({"_record": "_record", "_position": "_position", "_parent": "''"})
    root_array = f"CAST(array({root}) AS array<struct<_record variant, _position array<int>, _parent string>>)"
    passthrough_columns = [
        name for name in roots.columns if name not in ("_record", "_position")
    ]
    exceeds_parser_limit = f"_problem <=> '{PARSER_LIMIT}'"
    nodes = flatten_trees(root_array, children_expr, RECORD.depth_bound())
    parsed_nodes = roots.filter(f"NOT {exceeds_parser_limit}").selectExpr(
        *passthrough_columns, f"inline({nodes})"
    )
    deep_pages = roots.filter(exceeds_parser_limit).selectExpr(
        *ORIGIN_COLUMNS, "_position", "'' AS _parent", "_problem", "_raw"
    )
    return union_all(
        [
            parsed_nodes,
            parse_raw(deep_pages.mapInArrow(_parse_deep_nodes, deep_pages.schema)),
        ]
    )


def _parse_deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flatten pages that exceed Spark's JSON nesting limit into one row per node, with nested children removed."""

    def as_list(value) -> list:
        return value if isinstance(value, list) else [] if value is None else [value]

    def iter_nodes(page: dict) -> Iterator[dict]:
        try:
            body = parse_deep(page["_raw"])
        except ValueError:
            yield page | {"_problem": INVALID_JSON}
            return
        roots = body.get("Items") if isinstance(body, dict) else None
        stack = [
            (root, [index], "")
            for index, root in enumerate(roots if isinstance(roots, list) else [])
        ]
        while stack:
            node, position, parent = stack.pop()
            children = (
                as_list(node.pop("Elements", None)) if isinstance(node, dict) else []
            )
            yield page | {
                "_position": position,
                "_parent": parent,
                "_problem": None,
                "_raw": json.dumps(node),
            }
            if children and (webid := node.get("WebId")) not in (None, ""):
                webid = (
                    webid
                    if isinstance(webid, str)
                    else json.dumps(webid, separators=(",", ":"))
                )
                stack += [
                    (child, [*position, index], webid)
                    for index, child in enumerate(children)
                ]

    for batch in batches:
        nodes = (node for page in batch.to_pylist() for node in iter_nodes(page))
        yield from (
            pa.RecordBatch.from_pylist(list(rows), batch.schema)
            for rows in itertools.batched(nodes, 1024)
        )


def _directory(name: str, columns: str = "", parent: str | None = None) -> SourceTable:
    """Build a reference table of asset model objects. ``parent`` names the column holding the parent object's ID."""
    schema_ddl = ", ".join(
        filter(None, [_COMMON_COLUMNS, columns, parent and f"{parent} string"])
    )
    return SourceTable(
        name,
        schema_ddl,
        ("webid",),
        rules=_RULES.with_sources({parent: from_scope()} if parent else {}),
    )


def _event_frame_notes_table(
    name: str, prefix: str, author_field: str, **content: FieldReader
) -> SourceTable:
    sources = {
        "event_frame_webid": from_scope(),
        f"{prefix}_id": first_non_empty_text("Id", "WebId"),
        f"{prefix}_timestamp": first_of("Timestamp", "CreationDate"),
        f"{prefix}_user": first_non_empty_text("User", author_field),
        **content,
    }
    columns = ", ".join(
        f"{column} {'timestamp' if column.endswith('_timestamp') else 'string'}"
        for column in sources
    )
    return SourceTable(
        name,
        columns,
        ("event_frame_webid", f"{prefix}_id"),
        rules=MappingRules(sources),
    )


# Table schemas mirror the fields returned by the API.
SERVICE = Service(
    "historian",
    Envelope(
        BODY["Items"].elements(),
        texts="IF(endpoint = 'table_rows', from_json(body, 'Items array<string>').Items, NULL)",
    ),
    [
        SourceTable(
            "timeseries",
            """tag_webid string, timestamp timestamp, value double, good boolean, questionable boolean,
            substituted boolean, annotated boolean, units string, loaded_at timestamp""",
            mode=Mode.APPEND,
            endpoint="recorded",
            required=("tag_webid", "timestamp"),
            prepare=_extract_readings,
            rules=_RULES.with_sources(
                {
                    "tag_webid": computed("_tag"),
                    "value": _value,
                    "good": _quality_flag_reader("Good", True),
                    "questionable": _quality_flag_reader("Questionable", False),
                    "substituted": _quality_flag_reader("Substituted", False),
                    "annotated": _quality_flag_reader("Annotated", False),
                    "units": empty_if_absent("UnitsAbbreviation"),
                    "loaded_at": computed("current_timestamp()"),
                }
            ),
        ),
        SourceTable(
            "hierarchy",
            """element_webid string, name string, template_name string, description string, path string,
            parent_webid string, depth bigint, category_names array<string>""",
            ("element_webid",),
            endpoint="elements",
            prepare=_flatten_nodes,
            rules=_RULES.with_sources(
                {
                    "element_webid": first_non_empty_text("WebId"),
                    "parent_webid": computed("_parent"),
                    "depth": computed("size(_position) - 1L"),
                    **{
                        column: empty_if_absent(pascal_case(column))
                        for column in ("name", "template_name", "description", "path")
                    },
                }
            ),
        ),
        SourceTable(
            "event_frames",
            """event_frame_webid string, name string, template_name string, start_time timestamp,
            end_time timestamp, primary_referenced_element_webid string, description string,
            category_names array<string>, attributes map<string, string>""",
            ("event_frame_webid",),
            mode=Mode.CDC,
            rules=_RULES.with_sources(
                {
                    "event_frame_webid": first_non_empty_text("WebId"),
                    "primary_referenced_element_webid": "PrimaryReferencedElementWebId",
                }
            ),
        ),
        SourceTable(
            "table_rows",
            "table_webid string, row_index bigint, columns map<string, string>",
            ("table_webid", "row_index"),
            rules=_RULES.with_sources(
                {
                    "table_webid": from_scope(),
                    "row_index": "Index",
                    "columns": computed(raw_json_map(RECORD, "Columns")),
                }
            ),
        ),
        SourceTable(
            "point_attributes",
            "point_webid string, name string, value string, type string",
            ("point_webid", "name"),
            rules=_RULES.with_sources({"point_webid": from_scope()}),
        ),
        _directory("dataservers"),
        _directory(
            "points", "descriptor string, engineering_units string", "dataserver_webid"
        ),
        _directory("assetservers"),
        _directory("assetdatabases", parent="assetserver_webid"),
        _directory("element_attributes", _ATTRIBUTE, "element_webid"),
        _directory("element_templates", parent="assetdatabase_webid"),
        _directory("element_template_attributes", _ATTRIBUTE, "elementtemplate_webid"),
        _directory("attribute_templates", "type string", "elementtemplate_webid"),
        _directory("categories", "category_type string", "assetdatabase_webid"),
        _directory(
            "analyses",
            "analysis_template_name string, target_element_webid string",
            "assetdatabase_webid",
        ),
        _directory("analysis_templates", parent="assetdatabase_webid"),
        _directory("tables", parent="assetdatabase_webid"),
        _directory("units_of_measure", "abbreviation string, quantity_type string"),
        _directory("eventframe_attributes", _ATTRIBUTE, "event_frame_webid"),
        _directory("eventframe_templates", parent="assetdatabase_webid"),
        _directory(
            "eventframe_template_attributes", "type string", "eventframe_template_webid"
        ),
        _event_frame_notes_table(
            "eventframe_acknowledgements",
            "ack",
            "AcknowledgedBy",
            comment=first_non_empty_text("Comment"),
        ),
        _event_frame_notes_table(
            "eventframe_annotations",
            "annotation",
            "CreatedBy",
            text=first_non_empty_text("Text", "Message"),
        ),
    ],
)


def count_point_types(points: DataFrame) -> DataFrame:
    """Count points by the first word of their descriptor and by units, ranked by descending count."""
    descriptor, units = (
        text.strip(f"coalesce({column}, '')")
        for column in ("descriptor", "engineering_units")
    )
    point_type = (
        f"coalesce(nullif(substring_index({descriptor}, ' ', 1), ''), 'Unknown')"
    )
    counts = aggregate(
        points,
        [f"{point_type} AS point_type", f"{units} AS engineering_units"],
        {"count_points": "count(*)"},
    )
    order_by = ["count_points DESC", "point_type", "engineering_units"]
    return with_running_total(
        counts,
        [],
        order_by,
        "struct(-count_points, left(point_type, 2))",
        "sort_position",
    )
