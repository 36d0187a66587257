"""Shared drive source: documents, spreadsheets and spreadsheet cell values."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json
from sluiceway.functions.sql import sql_lambda, literal
from sluiceway.functions.text import from_utf8
from sluiceway.operators.conform import Converter, MappingRules
from sluiceway.operators.relations import enrich
from sluiceway.operators.reshape import aggregate, explode_with_position, explode_grid
from sluiceway.plans.readers import from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable, Step
from sluiceway.session import collect_bounded
from sluiceway.sources.content import select_best_downloads
from sluiceway.sources.pages import BODY, Envelope

_FILE = "id string, name string, mimeType string, trashed boolean, createdTime timestamp, modifiedTime timestamp"
_MAX_SHEET_COLUMNS = 20_000


def _files(name: str, kind: str, transform: Step = lambda files: files) -> SourceTable:
    def filter_and_transform(files: DataFrame) -> DataFrame:
        return transform(
            files.filter(f"endswith(mimeType, '.{kind}') AND trashed IS NOT TRUE").drop(
                "trashed"
            )
        )

    return SourceTable(
        name, _FILE, ("id",), endpoint="files", derive=filter_and_transform
    )


def _read_raw_cells(sheet: Json, convert: Converter) -> str:
    """Parse cells from the raw JSON to preserve formatting such as ``1.0``, unless any row is not an array."""
    raw_cells = "from_json(_raw, '`values` array<array<string>>').`values`"
    is_array = sql_lambda(lambda row: f"{Json(row).elements()} IS NOT NULL")
    return f"IF(forall({sheet['values'].elements()}, {is_array}), {raw_cells}, {convert(sheet['values'])})"


SPREADSHEETS = _files("spreadsheets", "spreadsheet")

# The most recently ingested grid for each spreadsheet, as rows of string cells.
GRIDS = SourceTable(
    "grids",
    "spreadsheet_id string, grid array<array<string>>",
    ("spreadsheet_id",),
    mode=Mode.CDC,
    endpoint="values",
    rules=MappingRules({"spreadsheet_id": from_scope(), "grid": _read_raw_cells}),
)

SERVICE = Service(
    "drive",
    Envelope(
        BODY["files"].elements(),
        singles={"values": BODY},
        texts="IF(endpoint = 'values', array(body), NULL)",
    ),
    [SPREADSHEETS, _files("documents", "document"), GRIDS],
)


def documents_with_text(downloads: DataFrame) -> SourceTable:
    """Build the documents table with each document's latest text. Failed or empty downloads yield null."""

    def attach_content(documents: DataFrame) -> DataFrame:
        content = {"content": f"nullif({from_utf8('content')}, '')"}
        return enrich(
            documents, select_best_downloads(downloads), {"id": "parent_path"}, content
        )

    return _files("documents", "document", attach_content)


def sheet_cells(grids: DataFrame) -> DataFrame:
    """Unpivot all sheets into long format, with one row per data row and header column."""
    return explode_grid(grids, "grid", ["spreadsheet_id"])


def sheet_table(cells: DataFrame, spreadsheet_id: str) -> DataFrame:
    """Pivot one sheet from :func:`sheet_cells` to wide format, suffixing duplicate names with the column index."""
    sheet = cells.filter(f"spreadsheet_id = {literal(spreadsheet_id)}")
    header = sheet.filter("row_index = 2").select("col_index", "column_name")
    columns, name_counts = {}, Counter(["row_index"])
    for index, name in sorted(
        collect_bounded(header, _MAX_SHEET_COLUMNS, "columns in a sheet")
    ):
        name_counts[name.lower()] += 1
        unique_name = name if name_counts[name.lower()] == 1 else f"{name}__{index}"
        columns[unique_name] = f"max(cell) FILTER (WHERE col_index = {index})"
    return (
        aggregate(sheet, ["row_index"], columns)
        if columns
        else sheet.select("row_index")
    )


def sheet_rows(grids: DataFrame, spreadsheet_id: str) -> DataFrame:
    """Return each row of a headerless sheet as an array of cells with a 1-based row index."""
    return explode_with_position(
        grids.filter(f"spreadsheet_id = {literal(spreadsheet_id)}"),
        "grid",
        [],
        "row_index",
        "values",
    )
