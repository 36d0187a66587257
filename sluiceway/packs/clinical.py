"""Clinical records: FHIR R4 search bundles, one endpoint per resource type.

A profile defines the columns a resource type has in addition to the common ones. Profiles are checked in order
and the first to define a type takes precedence, so a custom profile can override one type without affecting others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from sluiceway.functions.json import Json
from sluiceway.functions.sql import literal
from sluiceway.operators.conform import FieldReader, MappingRules
from sluiceway.plans.readers import as_json, camel_case, computed, from_locator
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.pages import BODY, Envelope


@dataclass(frozen=True)
class Projection:
    """Resource-specific columns as DDL, with source mappings for those the naming rule cannot resolve."""

    columns: str
    sources: Mapping[str, str | FieldReader] = field(default_factory=dict)

    def extended(
        self, columns: str, sources: Mapping[str, str | FieldReader]
    ) -> Projection:
        """Return a copy of this projection with additional columns and source mappings."""
        return Projection(f"{self.columns}, {columns}", {**self.sources, **sources})


Profile = Mapping[str, Projection]

# FHIR data types, limited to the elements needed for analytics.
CODING = "struct<system string, code string, display string>"
CONCEPT = f"struct<coding array<{CODING}>, text string>"
REFERENCE = "struct<reference string, display string>"
PERIOD = "struct<start timestamp, `end` timestamp>"
QUANTITY = "struct<value double, unit string, system string, code string>"
CONCEPTS = f"array<{CONCEPT}>"
REFERENCES = f"array<{REFERENCE}>"
IDENTIFIERS = "array<struct<system string, value string, use string>>"
CONTACT_POINTS = "array<struct<system string, value string, use string>>"
NAMES = "array<struct<family string, given array<string>, text string, use string>>"
NOTES = "array<struct<text string, time timestamp>>"
ADDRESSES = """array<struct<use string, line array<string>, city string, district string, postalCode string,
    country string>>"""

_COMMON_COLUMNS = "id string, resourceType string, lastUpdated timestamp, raw_json string, extension string"


def concept_code(concept: str) -> str:
    """Return SQL for the code of the first coding in a typed CodeableConcept column."""
    return f"get({concept}.coding, 0).code"


def extension(element: Json, url_suffix: str) -> Json:
    """Return the element's first extension whose URL ends with ``url_suffix``."""
    return element["extension"].first(
        lambda entry: f"endswith({entry['url'].text()}, {literal(url_suffix)})"
    )


def _element_name(column: str) -> str:
    return camel_case(column.replace("_datetime", "_date_time"))


def _first_dose_reader(name: str) -> FieldReader:
    return from_locator(
        lambda dosage: dosage["doseAndRate"].first()["doseQuantity"][name]
    )


def _nhs_number(patient: Json) -> Json:
    return patient["identifier"].first(
        lambda entry: f"endswith({entry['system'].text()}, '/Id/nhs-number')"
    )["value"]


def _death_notification_status(patient: Json) -> Json:
    extensions = extension(patient, "DeathNotificationStatus")["extension"]
    return extensions.first(
        lambda ext: f"{ext['url'].text()} = 'deathNotificationStatus'"
    )["valueCodeableConcept"]


_RULES = MappingRules(
    {
        ".resourceType": computed("_endpoint"),
        ".lastUpdated": "meta.lastUpdated",
        ".raw_json": computed("coalesce(_raw, to_json(_record))"),
        ".extension": as_json("extension"),
        "coding": lambda concept, convert: f"array_compact({convert(concept['coding'])})",
    },
    naming=_element_name,
    missing_list_is_empty=True,
)

# Elements selected for each resource type's table, named after the R4 specification.
BASE_R4: Profile = {
    "Patient": Projection(
        f"""identifier {IDENTIFIERS}, active boolean, name {NAMES}, telecom {CONTACT_POINTS}, gender string,
        birthDate string, deceased_boolean boolean, deceased_datetime timestamp, address {ADDRESSES},
        maritalStatus {CONCEPT}, generalPractitioner {REFERENCES}, managingOrganization {REFERENCE}"""
    ),
    "Observation": Projection(
        f"""status string, category {CONCEPTS}, code {CONCEPT}, subject {REFERENCE}, encounter {REFERENCE},
        effective_datetime timestamp, effective_period {PERIOD}, issued timestamp, performer {REFERENCES},
        value_quantity {QUANTITY}, value_codeable_concept {CONCEPT}, value_string string, value_boolean boolean,
        value_integer bigint, data_absent_reason {CONCEPT}, interpretation {CONCEPTS}, body_site {CONCEPT},
        method {CONCEPT}, specimen {REFERENCE}, device {REFERENCE},
        reference_range array<struct<low_value double, low_unit string, high_value double, high_unit string,
            type {CONCEPT}, text string>>,
        has_member {REFERENCES}, derived_from {REFERENCES},
        component array<struct<code {CONCEPT}, value_quantity {QUANTITY}, value_string string,
            value_codeable_concept {CONCEPT}, value_boolean boolean, value_integer bigint,
            data_absent_reason {CONCEPT}>>""",
        {
            "low_value": "low.value",
            "low_unit": "low.unit",
            "high_value": "high.value",
            "high_unit": "high.unit",
        },
    ),
    "Condition": Projection(
        f"""identifier {IDENTIFIERS}, clinical_status {CONCEPT}, verification_status {CONCEPT}, category {CONCEPTS},
        severity {CONCEPT}, code {CONCEPT}, body_site {CONCEPTS}, subject {REFERENCE}, encounter {REFERENCE},
        onset_datetime timestamp, onset_period {PERIOD}, onset_string string, abatement_datetime timestamp,
        abatement_string string, recorded_date string, recorder {REFERENCE}, asserter {REFERENCE}, note {NOTES}"""
    ),
    "AllergyIntolerance": Projection(
        f"""identifier {IDENTIFIERS}, clinical_status {CONCEPT}, verification_status {CONCEPT}, type string,
        category array<string>, criticality string, code {CONCEPT}, patient {REFERENCE}, encounter {REFERENCE},
        onset_datetime timestamp, onset_string string, recorded_date string, recorder {REFERENCE},
        asserter {REFERENCE}, last_occurrence timestamp, note {NOTES},
        reaction array<struct<substance {CONCEPT}, manifestation {CONCEPTS}, description string, onset timestamp,
            severity string, exposure_route {CONCEPT}>>"""
    ),
    "Encounter": Projection(
        f"""identifier {IDENTIFIERS}, status string, class_coding {CODING}, type {CONCEPTS}, service_type {CONCEPT},
        priority {CONCEPT}, subject {REFERENCE}, episode_of_care {REFERENCES},
        participant array<struct<type {CONCEPTS}, period {PERIOD}, individual {REFERENCE}>>,
        appointment {REFERENCES}, period {PERIOD}, reason_code {CONCEPTS}, reason_reference {REFERENCES},
        diagnosis array<struct<condition {REFERENCE}, use {CONCEPT}, rank bigint>>,
        hospitalization struct<admit_source {CONCEPT}, re_admission {CONCEPT}, discharge_disposition {CONCEPT},
            origin {REFERENCE}, destination {REFERENCE}>,
        location array<struct<location {REFERENCE}, status string, physical_type {CONCEPT}, period {PERIOD}>>,
        service_provider {REFERENCE}, part_of {REFERENCE}""",
        {"class_coding": "class"},
    ),
    "Procedure": Projection(
        f"""identifier {IDENTIFIERS}, status string, status_reason {CONCEPT}, category {CONCEPT}, code {CONCEPT},
        subject {REFERENCE}, encounter {REFERENCE}, performed_datetime timestamp, performed_period {PERIOD},
        recorder {REFERENCE}, asserter {REFERENCE},
        performer array<struct<function {CONCEPT}, actor {REFERENCE}, on_behalf_of {REFERENCE}>>,
        location {REFERENCE}, reason_code {CONCEPTS}, reason_reference {REFERENCES}, body_site {CONCEPTS},
        outcome {CONCEPT}, report {REFERENCES}, complication {CONCEPTS}, follow_up {CONCEPTS}, note {NOTES}"""
    ),
    "DiagnosticReport": Projection(
        f"""identifier {IDENTIFIERS}, based_on {REFERENCES}, status string, category {CONCEPTS}, code {CONCEPT},
        subject {REFERENCE}, encounter {REFERENCE}, effective_datetime timestamp, effective_period {PERIOD},
        issued timestamp, performer {REFERENCES}, results_interpreter {REFERENCES}, specimen {REFERENCES},
        result {REFERENCES}, conclusion string, conclusion_code {CONCEPTS}"""
    ),
    "MedicationRequest": Projection(
        f"""identifier {IDENTIFIERS}, status string, status_reason {CONCEPT}, intent string, category {CONCEPTS},
        priority string, medication_codeable_concept {CONCEPT}, medication_reference {REFERENCE},
        subject {REFERENCE}, encounter {REFERENCE}, authored_on string, requester {REFERENCE},
        reason_code {CONCEPTS}, reason_reference {REFERENCES}, note {NOTES},
        dosage_instruction array<struct<text string, timing_code string, dose_value double, dose_unit string,
            route {CONCEPT}, site {CONCEPT}>>,
        dispense_request struct<validity_period {PERIOD}, number_of_repeats_allowed bigint, quantity_value double,
            quantity_unit string, expected_supply_duration_value double, expected_supply_duration_unit string>,
        substitution_allowed_boolean boolean""",
        {
            "timing_code": from_locator(
                lambda dosage: dosage.at("timing.code.coding").first()["code"]
            ),
            "dose_value": _first_dose_reader("value"),
            "dose_unit": _first_dose_reader("unit"),
            "quantity_value": "quantity.value",
            "quantity_unit": "quantity.unit",
            "expected_supply_duration_value": "expectedSupplyDuration.value",
            "expected_supply_duration_unit": "expectedSupplyDuration.unit",
            "substitution_allowed_boolean": "substitution.allowedBoolean",
        },
    ),
    "Immunization": Projection(
        f"""identifier {IDENTIFIERS}, status string, status_reason {CONCEPT}, vaccine_code {CONCEPT},
        patient {REFERENCE}, encounter {REFERENCE}, occurrence_datetime timestamp, occurrence_string string,
        recorded string, primary_source boolean, manufacturer {REFERENCE}, lot_number string,
        expiration_date string, site {CONCEPT}, route {CONCEPT}, dose_quantity {QUANTITY},
        performer array<struct<function {CONCEPT}, actor {REFERENCE}>>, reason_code {CONCEPTS},
        reason_reference {REFERENCES}, is_subpotent boolean, program_eligibility {CONCEPTS},
        funding_source {CONCEPT},
        protocol_applied array<struct<series string, authority {REFERENCE}, target_disease {CONCEPTS},
            dose_number_positive_int bigint, dose_number_string string, series_doses_positive_int bigint,
            series_doses_string string>>"""
    ),
    "Coverage": Projection(
        f"""identifier {IDENTIFIERS}, status string, type {CONCEPT}, policy_holder {REFERENCE},
        subscriber {REFERENCE}, subscriber_id string, beneficiary {REFERENCE}, dependent string,
        relationship {CONCEPT}, period {PERIOD}, payor {REFERENCES},
        class_coverage array<struct<type {CONCEPT}, value string, name string>>, `order` bigint, network string,
        subrogation boolean""",
        {"class_coverage": "class"},
    ),
    "CarePlan": Projection(
        f"""identifier {IDENTIFIERS}, status string, intent string, category {CONCEPTS}, title string,
        description string, subject {REFERENCE}, encounter {REFERENCE}, period {PERIOD}, created string,
        author {REFERENCE}, care_team {REFERENCES}, addresses {REFERENCES}, goal {REFERENCES},
        activity array<struct<reference {REFERENCE}, detail_status string, detail_code {CONCEPT},
            detail_description string>>,
        note {NOTES}""",
        {
            "detail_status": "detail.status",
            "detail_code": "detail.code",
            "detail_description": "detail.description",
        },
    ),
    "Goal": Projection(
        f"""identifier {IDENTIFIERS}, lifecycle_status string, achievement_status {CONCEPT}, category {CONCEPTS},
        priority {CONCEPT}, description {CONCEPT}, subject {REFERENCE}, start_date string,
        start_codeable_concept {CONCEPT},
        target array<struct<measure {CONCEPT}, detail_quantity {QUANTITY}, detail_string string,
            detail_boolean boolean, due_date string>>,
        status_date string, status_reason string, expressed_by {REFERENCE}, addresses {REFERENCES}, note {NOTES}"""
    ),
    "Device": Projection(
        f"""identifier {IDENTIFIERS}, status string, status_reason {CONCEPTS}, manufacturer string,
        manufacture_date string, expiration_date string, lot_number string, serial_number string,
        device_name array<struct<name string, type string>>, model_number string, type {CONCEPT},
        patient {REFERENCE}, owner {REFERENCE}, contact {CONTACT_POINTS}, note {NOTES}, safety {CONCEPTS}"""
    ),
    "DocumentReference": Projection(
        f"""identifier {IDENTIFIERS}, status string, doc_status string, type {CONCEPT}, category {CONCEPTS},
        subject {REFERENCE}, date timestamp, author {REFERENCES}, authenticator {REFERENCE}, custodian {REFERENCE},
        relates_to array<struct<code string, target {REFERENCE}>>, description string, security_label {CONCEPTS},
        content array<struct<attachment_url string, attachment_title string, attachment_content_type string,
            format_code string, format_system string>>,
        context struct<encounter {REFERENCES}, event {CONCEPTS}, period {PERIOD}, facility_type {CONCEPT},
            practice_setting {CONCEPT}>""",
        {
            "attachment_url": "attachment.url",
            "attachment_title": "attachment.title",
            "attachment_content_type": "attachment.contentType",
            "format_code": "format.code",
            "format_system": "format.system",
        },
    ),
}

# Additional Patient columns in the UK Core profile, extracted from identifiers and extensions.
UK_CORE: Profile = {
    "Patient": BASE_R4["Patient"].extended(
        f"""nhs_number string, ethnic_category {CONCEPT}, birth_sex {CONCEPT}, death_notification_status {CONCEPT},
        interpreter_required boolean, residential_status {CONCEPT}""",
        {
            "nhs_number": from_locator(_nhs_number),
            "ethnic_category": from_locator(
                lambda patient: extension(patient, "EthnicCategory")[
                    "valueCodeableConcept"
                ]
            ),
            "birth_sex": from_locator(
                lambda patient: extension(patient, "BirthSex")["valueCodeableConcept"]
            ),
            "death_notification_status": from_locator(_death_notification_status),
            "interpreter_required": from_locator(
                lambda patient: extension(patient, "interpreterRequired")[
                    "valueBoolean"
                ]
            ),
            "residential_status": from_locator(
                lambda patient: extension(patient, "ResidentialStatus")[
                    "valueCodeableConcept"
                ]
            ),
        },
    )
}

DEFAULT_PROFILES = (UK_CORE, BASE_R4)


def resource_table(
    resource_type: str, profiles: Sequence[Profile] = DEFAULT_PROFILES
) -> SourceTable:
    """Define a resource type's table, falling back to ``BASE_R4``. Unknown types get only the common columns."""
    projection = next(
        (
            profile[resource_type]
            for profile in (*profiles, BASE_R4)
            if resource_type in profile
        ),
        None,
    )
    columns = (
        f"{_COMMON_COLUMNS}, {projection.columns}" if projection else _COMMON_COLUMNS
    )
    rules = _RULES.with_sources(projection.sources if projection else {})
    return SourceTable(resource_type, columns, ("id",), "lastUpdated", rules=rules)


# Writes each landed resource type, including unknown types, to a separate table with the common columns.
ALL_RESOURCES = SourceTable(
    "resources",
    _COMMON_COLUMNS,
    ("resourceType", "id"),
    "lastUpdated",
    endpoint="*",
    rules=_RULES,
    split_by="resourceType",
)

SERVICE = Service(
    "clinical",
    Envelope(
        f"{BODY['entry'].cast('array<struct<resource variant>>')}.resource",
        texts="from_json(body, 'entry array<struct<resource string>>').entry.resource",
    ),
    [resource_table(resource_type) for resource_type in BASE_R4],
    declare=lambda resource_type, _options: resource_table(resource_type),
)
