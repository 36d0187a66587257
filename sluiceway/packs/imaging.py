"""Medical imaging source: DICOM JSON search results for studies, series and instances.

The cursor is the study date, so ties are common and are broken by taking the latest ingested record. Child records
often omit their parents' tags and inherit them. Inheritance is reapplied when a study is ingested with a later date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json
from sluiceway.functions.sql import first_non_empty, literal
from sluiceway.functions.text import path_segment
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.operators.relations import KeySet, enrich, fill_from_parent
from sluiceway.operators.reshape import with_columns
from sluiceway.plans.readers import computed
from sluiceway.plans.service import Service
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.content import select_best_downloads, save_files
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import Envelope
from sluiceway.sources.records import RECORD, to_quarantine_rows, from_quarantine_rows
from sluiceway.tables import Table

# DICOM attribute tags.
SOP_CLASS_UID = "00080016"
SOP_INSTANCE_UID = "00080018"
STUDY_DATE = "00080020"
SERIES_DATE = "00080021"
CONTENT_DATE = "00080023"
STUDY_TIME = "00080030"
CONTENT_TIME = "00080033"
ACCESSION_NUMBER = "00080050"
MODALITY = "00080060"
MODALITIES_IN_STUDY = "00080061"
STUDY_DESCRIPTION = "00081030"
SERIES_DESCRIPTION = "0008103E"
PATIENT_NAME = "00100010"
PATIENT_ID = "00100020"
BODY_PART_EXAMINED = "00180015"
SLICE_THICKNESS = "00180050"
STUDY_INSTANCE_UID = "0020000D"
SERIES_INSTANCE_UID = "0020000E"
SERIES_NUMBER = "00200011"
INSTANCE_NUMBER = "00200013"
STUDY_RELATED_SERIES = "00201206"
STUDY_RELATED_INSTANCES = "00201208"

# For each child endpoint, the expression that extracts the parent study UID from a page's scope.
_STUDY_UID_FROM_SCOPE = {"series": "_scope", "instances": path_segment("_scope", 0)}


def tag_values(dataset: Json, tag: str) -> Json:
    """Return an attribute's ``Value`` array, accepting an uppercase or lowercase tag."""
    attribute = (
        dataset[tag]
        if tag.isdigit()
        else dataset[tag.upper()].or_else(dataset[tag.lower()])
    )
    return attribute["Value"]


def _first(tag: str) -> FieldReader:
    return lambda dataset, convert: convert(tag_values(dataset, tag)[0])


def _tag_with_fallback(tag: str, fallback_expr: str) -> FieldReader:
    return (
        lambda dataset, _convert: f"coalesce(nullif({tag_values(dataset, tag)[0].text()}, ''), {fallback_expr})"
    )


def _read_modalities(dataset: Json, convert: Converter) -> str:
    return f"nullif({convert(tag_values(dataset, MODALITIES_IN_STUDY))}, array())"


def _read_patient_name(dataset: Json, _convert: Converter) -> str:
    name = tag_values(dataset, PATIENT_NAME)[0]
    preferred_name = first_non_empty(
        *(name[group].text() for group in ("Alphabetic", "Ideographic", "Phonetic"))
    )
    return f"IF({name.is_object()}, {preferred_name}, {name.text()})"


def _inherit_study_date(endpoint: str):
    join_keys = {_STUDY_UID_FROM_SCOPE[endpoint]: "study_instance_uid"}
    return lambda children, studies: fill_from_parent(
        children, studies, join_keys, ["study_date"]
    )


def _attach_metadata(instances: DataFrame, metadata: DataFrame) -> DataFrame:
    join_keys = {"sop_instance_uid": "sop_instance_uid"}
    return enrich(
        instances.drop("metadata"), metadata, join_keys, {"metadata": "metadata"}
    )


STUDIES = SourceTable(
    "studies",
    """study_instance_uid string, patient_id string, patient_name string, study_date string, study_time string,
    accession_number string, study_description string, modalities_in_study array<string>,
    number_of_study_related_series bigint, number_of_study_related_instances bigint""",
    ("study_instance_uid",),
    "study_date",
    rules=MappingRules(
        {
            "study_instance_uid": _first(STUDY_INSTANCE_UID),
            "patient_id": _first(PATIENT_ID),
            "patient_name": _read_patient_name,
            "study_date": _first(STUDY_DATE),
            "study_time": _first(STUDY_TIME),
            "accession_number": _first(ACCESSION_NUMBER),
            "study_description": _first(STUDY_DESCRIPTION),
            "modalities_in_study": _read_modalities,
            "number_of_study_related_series": _first(STUDY_RELATED_SERIES),
            "number_of_study_related_instances": _first(STUDY_RELATED_INSTANCES),
        }
    ),
)

SERIES = SourceTable(
    "series",
    """series_instance_uid string, study_instance_uid string, study_date string, series_number bigint,
    series_description string, modality string, body_part_examined string, series_date string""",
    ("series_instance_uid",),
    "study_date",
    rules=MappingRules(
        {
            "series_instance_uid": _first(SERIES_INSTANCE_UID),
            "study_instance_uid": _tag_with_fallback(STUDY_INSTANCE_UID, "_scope"),
            "study_date": _first(STUDY_DATE),
            "series_number": _first(SERIES_NUMBER),
            "series_description": _first(SERIES_DESCRIPTION),
            "modality": _first(MODALITY),
            "body_part_examined": _first(BODY_PART_EXAMINED),
            "series_date": _first(SERIES_DATE),
        }
    ),
    parents={"studies": _inherit_study_date("series")},
)

METADATA = SourceTable(
    "metadata",
    "sop_instance_uid string, metadata variant",
    ("sop_instance_uid",),
    mode=Mode.CDC,
    rules=MappingRules(
        {"sop_instance_uid": _first(SOP_INSTANCE_UID), "metadata": computed("_record")}
    ),
)

INSTANCES = SourceTable(
    "instances",
    """sop_instance_uid string, series_instance_uid string, study_instance_uid string, sop_class_uid string,
    instance_number bigint, study_date string, content_date string, content_time string, metadata variant""",
    ("sop_instance_uid",),
    "study_date",
    rules=MappingRules(
        {
            "sop_instance_uid": _first(SOP_INSTANCE_UID),
            "series_instance_uid": _tag_with_fallback(
                SERIES_INSTANCE_UID, path_segment("_scope", 1)
            ),
            "study_instance_uid": _tag_with_fallback(
                STUDY_INSTANCE_UID, path_segment("_scope", 0)
            ),
            "sop_class_uid": _first(SOP_CLASS_UID),
            "instance_number": _first(INSTANCE_NUMBER),
            "study_date": _first(STUDY_DATE),
            "content_date": _first(CONTENT_DATE),
            "content_time": _first(CONTENT_TIME),
            "metadata": computed("NULL"),
        }
    ),
    parents={"studies": _inherit_study_date("instances"), "metadata": _attach_metadata},
)

# Instances with the path, checksum and source download ID of their archived files.
ARCHIVED_INSTANCES = replace(
    INSTANCES,
    columns=f"{INSTANCES.columns}, file_id bigint, file_path string, sha256 string",
    rules=INSTANCES.rules.with_sources(
        {
            "file_id": computed("bigint(NULL)"),
            "file_path": computed("string(NULL)"),
            "sha256": computed("string(NULL)"),
        }
    ),
)


def _propagate_to_children(sync: Sync, records: DataFrame, label: str) -> None:
    """Propagate a batch's study and metadata updates to previously synced child records."""
    for table in sync.tables.values():
        if table.parents and table.mode is Mode.CDC:
            _propagate_study_dates(sync, table, records, label)
            if "metadata" in table.parents:
                _propagate_metadata(sync, table, label)


def _propagate_study_dates(
    sync: Sync, table: SourceTable, records: DataFrame, label: str
) -> None:
    """Store records that lack a study date and replay them when their study is updated. Dates never decrease."""
    undated_table = Table(
        sync.spark,
        f"{sync.path(table.name)}/_undated",
        sort_by=["study_instance_uid", "landing_id"],
    )
    if undated_table.exists():
        updated_study_keys = KeySet.of(
            sync.targets["studies"].written_by(label), ["study_instance_uid"]
        )
        parents = {name: sync.read(name) for name in table.parents}
        replayed_changes = table.changes(
            from_quarantine_rows(updated_study_keys.pick(undated_table.read())), parents
        )
        sync.targets[table.name].merge(replayed_changes, f"{label}.dates")
    study_date = f"coalesce({tag_values(RECORD, STUDY_DATE)[0].text()}, '')"
    undated_records = records.filter(
        f"_endpoint = {literal(table.endpoint)} AND _problem IS NULL AND {study_date} = ''"
    )
    undated_table.append(
        to_quarantine_rows(
            undated_records,
            table.name,
            f"{_STUDY_UID_FROM_SCOPE[table.endpoint]} AS study_instance_uid",
        ),
        label,
    )


def _propagate_metadata(sync: Sync, table: SourceTable, label: str) -> None:
    instances = sync.targets[table.name]
    metadata = sync.targets["metadata"]
    if len(instances.commits()) > 1:
        updated_keys = KeySet.of(metadata.written_by(label), ["sop_instance_uid"])
        stored = (
            instances.state(updated_keys)
            if "sop_instance_uid" in table.keys
            else updated_keys.pick(instances.state())
        )
        refreshed = _attach_metadata(stored, metadata.read(updated_keys)).select(
            *stored.columns
        )
        instances.append(refreshed, f"{label}.metadata")


SERVICE = Service(
    "imaging",
    Envelope(),
    [STUDIES, SERIES, METADATA, INSTANCES],
    upkeep=_propagate_to_children,
)


def with_best_image(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``image_id`` and ``image_path`` for each ``instance_path``, preferring DICOM over a rendered image.

    Both are null if there is no successful download, or if any path segment is empty or contains only dots.
    """
    images = files.filter("kind = 'image' AND right(file_name, 4) IN ('.dcm', '.jpg')")
    safe_images = images.filter(f"NOT parent_path RLIKE {literal(r'(\A|/)\.*(/|\z)')}")
    # Rank downloads without their binary content, so only the selected files' bytes go through a later join.
    best_images = select_best_downloads(
        with_columns(safe_images, {"content": "left(content, 0)"}),
        prefer=["endswith(file_name, '.dcm')"],
    )
    image_columns = {
        "image_id": "file_id",
        "image_path": "concat(parent_path, right(file_name, 4))",
    }
    return enrich(rows, best_images, {"instance_path": "parent_path"}, image_columns)


def save_images(rows: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Save the images selected by :func:`with_best_image` and set ``file_path``, ``byte_count`` and ``sha256``."""
    images = enrich(
        rows,
        files.filter("kind = 'image'"),
        {"image_id": "file_id"},
        {"content": "content"},
    )
    file_columns = {
        "file_path": "image_path",
        "byte_count": "bigint(length(content))",
        "sha256": "sha2(content, 256)",
    }
    # Write cost depends on file count rather than size, so repartition across all cores even for small inputs.
    repartitioned = images.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "instance_path"
    )
    return save_files(with_columns(repartitioned, file_columns), folder)


def sync_archive(landing: Landing, root: str | None) -> Sync:
    """Sync instances and save their images under ``files``, writing only when the best download is new or changed."""
    sync = SERVICE.sync(landing, root, ARCHIVED_INSTANCES)
    instances = sync.targets["instances"]
    files = landing.read("export_files")
    stored = instances.state()
    path_parts = "study_instance_uid, '/', series_instance_uid, '/', sop_instance_uid"
    path_expr = f"IF(array_size(split(concat({path_parts}), '/')) = 3, concat({path_parts}), NULL) AS instance_path"
    best_images = with_best_image(
        stored.selectExpr("sop_instance_uid", "file_id", path_expr), files
    )
    saved_images = save_images(
        best_images.filter("NOT file_id <=> image_id"), files, sync.path("files")
    )
    updates = saved_images.selectExpr(
        "sop_instance_uid", "image_id AS file_id", "file_path", "sha256"
    )
    instances.append(
        stored.drop(*updates.columns[1:])
        .join(updates, "sop_instance_uid")
        .select(*stored.columns)
    )
    return sync


def instance_paths(pages: DataFrame) -> DataFrame:
    """The distinct ``study/series/instance`` paths of all listed instances."""
    path_expr = f"concat(_scope, '/', {tag_values(RECORD, SOP_INSTANCE_UID)[0].text()})"
    paths = SERVICE.records(pages, "instances").selectExpr(
        f"{path_expr} AS instance_path"
    )
    return paths.filter("instance_path IS NOT NULL").distinct()
