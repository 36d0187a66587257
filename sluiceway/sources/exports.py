"""Parse downloaded export files into records: CSV reports, JSON Lines and zipped JSON.

Each reader takes rows in the ``export_files`` schema and returns :mod:`sluiceway.sources.records`.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions import text
from sluiceway.functions.sql import sql_lambda, let, literal
from sluiceway.operators.reshape import evaluate_once
from sluiceway.sources.large_json import iter_array_elements
from sluiceway.sources.records import (
    HTTP_ERROR,
    INVALID_JSON,
    ORIGIN_COLUMNS,
    parse_raw,
)

IS_GOOD_FILE = "(http_status <=> 200 AND content IS NOT NULL)"

NO_CONTENT = "no_content"
BAD_ARCHIVE = "bad_archive"

# RFC 4180: a cell is either quoted, with embedded quotes doubled, or ends at the next comma or line break.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CSV_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_CSV_ROW_PATTERN = rf"(?![\r\n]|\z){_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"

_BATCH_CHARACTERS = 4 * 2**20


def read_export_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read all files under a folder into the ``export_files`` schema, with ``file_id`` ordered by modification time.

    A file's ``parent_path`` is the subfolder that contains it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.selectExpr(*_file_metadata_columns(folder, kind), "content")


def read_jsonl_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read a folder of JSON Lines files into records, like :func:`jsonl_records`. Large files are split across tasks."""
    lines_df = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(folder)
    # Line IDs increase within a task, so positions sort by file split offset first, then by line ID.
    position_exprs = (
        "_metadata.file_block_start div 1024",
        "monotonically_increasing_id() % 2147483648",
    )
    position = (
        f"array({', '.join(f'int({expr})' for expr in position_exprs)}) AS _position"
    )
    df = _opened(
        lines_df.selectExpr(
            *_file_metadata_columns(folder, kind), "binary(value) AS content", position
        ),
        "_position",
    )
    return _parse_lines(
        df.selectExpr(
            *ORIGIN_COLUMNS,
            "_problem",
            "_position",
            f"{text.from_utf8('content')} AS _raw",
        )
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Parse each CSV row into a record keyed by its file's header, lowercased with spaces replaced by underscores.

    Empty and missing cells become null. Spark's CSV reader cannot be used here because the files are stored as
    column values and have different schemas.
    """
    content = f"regexp_replace({text.from_utf8('content')}, {literal(f'^{_BYTE_ORDER_MARK}')}, '')"
    lines = f"regexp_extract_all({content}, {literal(_CSV_ROW_PATTERN)}, 0)"
    lines_df = evaluate_once(
        _opened(files), {"_lines": lines}, keep=[*ORIGIN_COLUMNS, "_problem"]
    )
    normalize_name = sql_lambda(lambda cell: f"replace(lower({cell}), ' ', '_')")
    with_header_df = evaluate_once(
        lines_df,
        {"_header": f"transform({_cells('get(_lines, 0)')}, {normalize_name})"},
    )
    rows_df = _explode_texts(
        with_header_df, "slice(_lines, 2, array_size(_lines))", "_header"
    )

    def build_record(cells: str) -> str:
        get_cell = sql_lambda(lambda _, index: f"nullif(get({cells}, {index}), '')", 2)
        return f"to_variant_object(map_from_arrays(_header, transform(_header, {get_cell})))"

    return evaluate_once(rows_df, {"_record": let(_cells("_raw"), build_record)}).drop(
        "_header"
    )


def jsonl_records(files: DataFrame) -> DataFrame:
    """Parse each line into a record. Lines are split on line feeds only, and blank lines are skipped."""
    return _parse_lines(
        _explode_texts(_opened(files), f"split({text.from_utf8('content')}, '\\n')")
    )


def zip_records(files: DataFrame, list_key: str) -> DataFrame:
    """Parse the records in the ``list_key`` array of each archive's first ``.json`` member.

    Members of any size are decompressed as a stream and parsed record by record. A corrupt member yields only an error row.
    """
    archives_df = _opened(files)
    schema = (
        archives_df.drop("content")
        .selectExpr("*", "int(NULL) AS _index", "string(NULL) AS _raw")
        .schema
    )
    return parse_raw(
        _repartition_texts(
            archives_df.mapInArrow(partial(_unzip, list_key), schema),
            [*ORIGIN_COLUMNS, "_problem"],
        )
    )


def _file_metadata_columns(folder: str, kind: str) -> list[str]:
    folder_name = folder.rstrip("/").rpartition("/")[2]
    path = "_metadata.file_path"
    modified_at = "_metadata.file_modification_time"
    relative_path = f"url_decode(replace(substring_index({path}, {literal(f'/{folder_name}/')}, -1), '+', '%2B'))"
    return [
        f"shiftleft(unix_millis({modified_at}), 20) + pmod(xxhash64({path}), 1048576) AS file_id",
        f"{literal(kind)} AS kind",
        f"nullif(regexp_extract({relative_path}, '(.*)/', 1), '') AS parent_path",
        f"substring_index({relative_path}, '/', -1) AS file_name",
        f"{modified_at} AS fetched_at",
        "200 AS http_status",
    ]


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    non_blank_pattern = literal(r"\S")
    return parse_raw(
        lines_df.filter(f"_problem IS NOT NULL OR _raw RLIKE {non_blank_pattern}")
    )


def _opened(files: DataFrame, *extra_columns: str) -> DataFrame:
    reason = f"CASE WHEN {IS_GOOD_FILE} THEN NULL WHEN http_status = 200 THEN '{NO_CONTENT}' ELSE '{HTTP_ERROR}' END"
    return files.selectExpr(
        "kind AS _endpoint",
        "parent_path AS _scope",
        "bigint(NULL) AS _run",
        "file_id AS _landing_id",
        "fetched_at AS _landed_at",
        "false AS _is_delete",
        f"{reason} AS _problem",
        f"CASE WHEN {IS_GOOD_FILE} THEN content END AS content",
        *extra_columns,
    )


def _explode_texts(files: DataFrame, array_expr: str, *extra_columns: str) -> DataFrame:
    passthrough = [*ORIGIN_COLUMNS, "_problem", *extra_columns]
    arrays_df = files.selectExpr(*passthrough, f"{array_expr} AS _texts")
    exploded_df = arrays_df.selectExpr(
        *passthrough, "posexplode_outer(_texts) AS (_index, _raw)"
    )
    return _repartition_texts(
        exploded_df.filter("_index IS NOT NULL OR _problem IS NOT NULL"), passthrough
    )


def _repartition_texts(raw_df: DataFrame, passthrough: list[str]) -> DataFrame:
    """Repartition raw records before parsing to avoid skew, since one export can contain a large share of them."""
    spark = raw_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned_df = raw_df.repartition(num_partitions, "_landing_id", "_index")
    return repartitioned_df.selectExpr(
        *passthrough, "array(_index) AS _position", "_raw"
    )


def _cells(line: str) -> str:
    def unquote(cell: str) -> str:
        inner, rest = (
            f"regexp_extract({cell}, {literal(f'(?s){_QUOTED_PATTERN}(.*)')}, {group})"
            for group in (1, 2)
        )
        return f"""IF(startswith({cell}, '"'), concat(replace({inner}, '""', '"'), {rest}), {cell})"""

    return f"transform(regexp_extract_all(concat(',', {line}), {literal(f',({_CSV_CELL_PATTERN})')}, 1), {sql_lambda(unquote)})"


def _unzip(
    list_key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(archives: pa.RecordBatch, entries: list[tuple]) -> pa.RecordBatch:
        row_indexes, reasons, record_indexes, raw_records = zip(*entries)
        arrays = [
            pa.array(reasons, pa.string()),
            pa.array(record_indexes, pa.int32()),
            pa.array(raw_records, pa.string()),
        ]
        origins = archives.select(ORIGIN_COLUMNS).take(list(row_indexes))
        return pa.record_batch(
            origins.columns + arrays, [*ORIGIN_COLUMNS, "_problem", "_index", "_raw"]
        )

    for batch in batches:
        buffer, buffered_chars = [], 0
        for row_index, (reason, content) in enumerate(
            zip(batch["_problem"].to_pylist(), batch["content"])
        ):
            for entry in (
                [(reason, None, None)]
                if reason
                else _read_member_records(content.as_py(), list_key)
            ):
                buffer.append((row_index, *entry))
                buffered_chars += len(entry[-1] or "")
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield build_batch(batch, buffer)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield build_batch(batch, buffer)


def _read_member_records(
    content: bytes, list_key: str
) -> Iterator[tuple[str | None, int | None, str | None]]:
    """Yield each record's index and raw text, or a single error reason. A first pass validates the whole member."""

    def iter_raw_records() -> Iterator[str | None]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member = [
                info for info in archive.infolist() if info.filename.endswith(".json")
            ][0]
            yield from iter_array_elements(
                io.TextIOWrapper(archive.open(member), "utf-8", "replace", newline=""),
                list_key,
            )

    try:
        remaining_arrays = sum(record is None for record in iter_raw_records())
    except MemoryError:
        raise
    except Exception as error:
        # Each compression codec raises a different exception type for corrupt data.
        yield (
            INVALID_JSON if isinstance(error, ValueError) else BAD_ARCHIVE
        ), None, None
        return
    # If the JSON key is duplicated, use its last occurrence.
    records = iter_raw_records()
    while remaining_arrays:
        remaining_arrays -= next(records) is None
    yield from ((None, index, record) for index, record in enumerate(records))
