"""Jobs for clinical records and medical imaging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.json import Json
from sluiceway.functions.sql import quote
from sluiceway.operators.relations import enrich
from sluiceway.operators.reshape import aggregate, union_with_source
from sluiceway.packs import clinical, imaging
from sluiceway.packs.clinical import concept_code
from sluiceway.session import new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.tables import Table

_IDENTITY_COLUMNS = ("id", "lastUpdated AS last_updated")

# SQL expressions for the (status, patient, primary concept) of each remaining typed FHIR resource.
_OTHER_RESOURCES = {
    "Condition": (concept_code("clinical_status"), "subject", "code"),
    "AllergyIntolerance": (concept_code("clinical_status"), "patient", "code"),
    "Procedure": ("status", "subject", "code"),
    "DiagnosticReport": ("status", "subject", "code"),
    "Immunization": ("status", "patient", "vaccine_code"),
    "Coverage": (
        "status",
        "beneficiary",
        "coalesce(type, get(class_coverage, 0).type)",
    ),
    "CarePlan": (
        "status",
        "subject",
        "coalesce(get(category, 0), get(activity, 0).detail_code)",
    ),
    "Goal": ("lifecycle_status", "subject", "description"),
    "Device": ("status", "patient", "type"),
    "DocumentReference": ("status", "subject", "type"),
}

_BLOOD_PRESSURE_PANEL = "55284-4"


def clinical_resources_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync each FHIR resource type, including unrecognized types, into its own table with the common columns."""
    sync = clinical.SERVICE.sync(Landing(spark, data_dir), out, clinical.ALL_RESOURCES)
    return sync.read(clinical.ALL_RESOURCES.name).selectExpr(
        "resourceType AS resource_type",
        *_IDENTITY_COLUMNS,
        "_landing_id AS page_id",
        "raw_json",
        "extension",
    )


def clinical_patients_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync patients using the national FHIR profile, which adds columns from identifiers and extensions."""
    return _sync_resource(spark, data_dir, out, "Patient").selectExpr(
        *_IDENTITY_COLUMNS,
        "active",
        "gender",
        "birthDate AS birth_date",
        "deceased_boolean",
        "deceased_datetime",
        "name.family AS family_names",
        "get(address, 0).city AS city",
        "nhs_number",
        *(
            f"{concept_code(name)} AS {name}"
            for name in ("ethnic_category", "birth_sex", "residential_status")
        ),
        "interpreter_required",
        f"{concept_code('death_notification_status')} AS death_notification_status",
    )


def clinical_observations_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync observations with one column per ``value[x]`` type and return them with flattened ranges and components."""
    return _sync_resource(spark, data_dir, out, "Observation").selectExpr(
        *_IDENTITY_COLUMNS,
        "status",
        f"{concept_code('code')} AS code",
        "subject.reference AS subject",
        "effective_datetime",
        "effective_period.start AS effective_start",
        "effective_period.end AS effective_end",
        "value_quantity.value AS value_quantity",
        "value_quantity.unit AS value_unit",
        f"{concept_code('value_codeable_concept')} AS value_code",
        "value_string",
        "value_boolean",
        "value_integer",
        "get(reference_range, 0).low_value AS range_low",
        "get(reference_range, 0).high_value AS range_high",
        "component.value_quantity.value AS component_values",
    )


def clinical_encounters_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync encounters with their participants, diagnoses, hospitalization details and locations."""
    return _sync_resource(spark, data_dir, out, "Encounter").selectExpr(
        *_IDENTITY_COLUMNS,
        "status",
        "class_coding.code AS class_code",
        "subject.reference AS subject",
        "period.start AS period_start",
        "period.end AS period_end",
        "participant.individual.reference AS participants",
        "diagnosis.condition.reference AS diagnoses",
        "diagnosis.rank AS diagnosis_ranks",
        "location.location.reference AS locations",
        f"{concept_code('hospitalization.discharge_disposition')} AS discharge_code",
    )


def clinical_medications_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync medication requests with flattened dosage and dispense details."""
    return _sync_resource(spark, data_dir, out, "MedicationRequest").selectExpr(
        *_IDENTITY_COLUMNS,
        "status",
        "subject.reference AS subject",
        "authored_on",
        f"{concept_code('medication_codeable_concept')} AS medication_code",
        "medication_reference.reference AS medication_reference",
        "dosage_instruction.dose_value AS dose_values",
        "dosage_instruction.dose_unit AS dose_units",
        "dosage_instruction.timing_code AS timing_codes",
        "dispense_request.number_of_repeats_allowed AS repeats_allowed",
        "dispense_request.quantity_value",
        "dispense_request.expected_supply_duration_value AS supply_duration",
    )


def clinical_other_typed_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the ten remaining typed tables. Return one row per resource, with type-specific columns as JSON ``details``."""
    sync = clinical.SERVICE.sync(Landing(spark, data_dir), out, *_OTHER_RESOURCES)

    def summarize_resources(resource_type: str) -> DataFrame:
        status_expr, patient_expr, concept_expr = _OTHER_RESOURCES[resource_type]
        common_columns = clinical.ALL_RESOURCES.schema.names
        detail_columns = [
            quote(name)
            for name in sync.tables[resource_type].schema.names
            if name not in common_columns
        ]
        return sync.read(resource_type).selectExpr(
            *_IDENTITY_COLUMNS,
            f"{status_expr} AS status",
            f"{patient_expr}.reference AS patient",
            f"{concept_code(concept_expr)} AS code",
            f"to_json(struct({', '.join(detail_columns)})) AS details",
        )

    return union_with_source(
        {
            resource_type: summarize_resources(resource_type)
            for resource_type in _OTHER_RESOURCES
        },
        "resource_type",
    )


def clinical_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current blood pressure panels with the patient's surname, selecting fields by nested path."""
    pages_df = Landing(spark, data_dir).read("api_pages")
    observations_df = clinical.SERVICE.read(
        pages_df,
        "Observation",
        "code.coding",
        "subject.reference",
        "effective_datetime",
        "component.value_quantity.value",
    )
    panels_df = observations_df.filter(
        f"{concept_code('code')} = '{_BLOOD_PRESSURE_PANEL}'"
    )
    patients_df = clinical.SERVICE.read(pages_df, "Patient", "name.family")
    enriched_df = enrich(
        panels_df,
        patients_df,
        {"subject.reference": "concat('Patient/', id)"},
        {"surname": "get(name, 0).family"},
    )
    return enriched_df.selectExpr(
        "id",
        "subject.reference AS subject",
        "surname",
        "effective_datetime",
        "get(component, 0).value_quantity.value AS systolic",
        "get(component, 1).value_quantity.value AS diastolic",
    )


def imaging_studies_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync imaging studies from search results keyed by DICOM tag."""
    studies_df = imaging.SERVICE.sync(Landing(spark, data_dir), out, "studies").read(
        "studies"
    )
    return studies_df.selectExpr(
        "study_instance_uid AS study_uid",
        "study_date",
        "study_time",
        "accession_number",
        "patient_id",
        "patient_name",
        "study_description AS description",
        "modalities_in_study AS modalities",
        "number_of_study_related_series AS series_count",
        "number_of_study_related_instances AS instance_count",
    )


def imaging_series_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync imaging series, filling a missing study ID or date from the parent study."""
    series_df = imaging.SERVICE.sync(Landing(spark, data_dir), out, "series").read(
        "series"
    )
    return series_df.selectExpr(
        "series_instance_uid AS series_uid",
        "study_instance_uid AS study_uid",
        "study_date",
        "series_number",
        "series_description AS description",
        "modality",
        "body_part_examined AS body_part",
        "series_date",
    )


def imaging_instances_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync imaging instances with inherited parent fields; extract modality and slice thickness from stored metadata."""
    instances_df = imaging.SERVICE.sync(
        Landing(spark, data_dir), out, "instances"
    ).read("instances")
    return instances_df.selectExpr(
        "sop_instance_uid AS instance_uid",
        "series_instance_uid AS series_uid",
        "study_instance_uid AS study_uid",
        "study_date",
        "sop_class_uid AS class_uid",
        "instance_number",
        "content_date",
        f"{_metadata(imaging.MODALITY).text()} AS modality",
        f"{_metadata(imaging.SLICE_THICKNESS).double()} AS slice_thickness",
    )


def imaging_ct_slice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance count and min/max slice thickness per CT series, using DICOM tags in the metadata."""
    pages_df = Landing(spark, data_dir).read("api_pages")
    instances_df = imaging.SERVICE.read(
        pages_df, "instances", "series_instance_uid", "metadata"
    )
    slices_df = instances_df.filter(
        f"{_metadata(imaging.MODALITY).text()} = 'CT'"
    ).selectExpr(
        "series_instance_uid AS series_uid",
        f"{_metadata(imaging.SLICE_THICKNESS).double()} AS thickness",
    )
    agg_exprs = {
        "instance_count": "count(*)",
        "thinnest": "min(thickness)",
        "thickest": "max(thickness)",
    }
    return aggregate(slices_df, ["series_uid"], agg_exprs)


def imaging_files_download(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save each instance's bytes to ``files/<study>/<series>/<instance>`` and return the stored manifest.

    A DICOM file is preferred to a rendered image. Instances that could not be fetched have null file columns.
    """
    landing = Landing(spark, data_dir)
    output_dir = out or new_work_folder(spark, "imaging-files")
    files_df = landing.read("export_files")
    manifest = Table(spark, f"{output_dir}/manifest")
    selected_images_df = imaging.with_best_image(
        imaging.instance_paths(landing.read("api_pages")), files_df
    )
    saved_df = imaging.save_images(selected_images_df, files_df, f"{output_dir}/files")
    manifest.replace(
        saved_df.select("instance_path", "file_path", "byte_count", "sha256")
    )
    return manifest.read()


def imaging_archive_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Mirror an imaging archive: sync its instances, save their files under ``files``, and record each file path."""
    return (
        imaging.sync_archive(Landing(spark, data_dir), out)
        .read("instances")
        .selectExpr(
            "sop_instance_uid AS instance_uid",
            "series_instance_uid AS series_uid",
            "study_instance_uid AS study_uid",
            "study_date",
            "file_path",
            "sha256",
        )
    )


def _sync_resource(
    spark: SparkSession, data_dir: str, out: str | None, resource_type: str
) -> DataFrame:
    return clinical.SERVICE.sync(Landing(spark, data_dir), out, resource_type).read(
        resource_type
    )


def _metadata(tag: str) -> Json:
    return imaging.tag_values(Json("metadata"), tag)[0]
