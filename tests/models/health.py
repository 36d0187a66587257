import hashlib

from tests.models.landed import greatest, group_by, latest, least
from tests.models.values import (
    as_json,
    at,
    boolean,
    double,
    each,
    first_non_empty,
    integer,
    listed,
    pick,
    piece,
    text,
    timestamp,
)


def _first_code(concept):
    return next(
        (
            text(at(coding, "code"))
            for coding in listed(at(concept, "coding")) or []
            if coding
        ),
        None,
    )


def _latest_resources(landed, *resource_types):
    rows = (
        {"type": page["endpoint"], "page_id": page["page_id"], "record": record}
        | {
            "id": text(record.get("id")),
            "last_updated": timestamp(at(record, "meta.lastUpdated")),
        }
        for page, record in landed.records("clinical", *resource_types)
    )
    return latest(rows, "type id", "last_updated")


def _project_resources(landed, resource_type, project):
    return [
        {"id": row["id"], "last_updated": row["last_updated"]} | project(row["record"])
        for row in _latest_resources(landed, resource_type)
    ]


def _find_by_suffix(entries, key, suffix):
    return next(
        (
            entry
            for entry in listed(entries) or []
            if (text(at(entry, key)) or "").endswith(suffix)
        ),
        None,
    )


def clinical_resources_sync(landed):
    for row in _latest_resources(landed):
        record = row.pop("record")
        yield {
            "resource_type": row.pop("type"),
            **row,
            "raw_json": as_json(record),
            "extension": as_json(record.get("extension")),
        }


def clinical_patients_sync(landed):
    def project(patient):
        def find_extension(suffix):
            return _find_by_suffix(patient.get("extension"), "url", suffix)

        death_extensions = (
            listed(at(find_extension("DeathNotificationStatus"), "extension")) or []
        )
        status_extension = next(
            (
                ext
                for ext in death_extensions
                if at(ext, "url") == "deathNotificationStatus"
            ),
            None,
        )
        return {
            **pick(patient, boolean, "active", deceased_boolean="deceasedBoolean"),
            **pick(
                patient, text, "gender", birth_date="birthDate", city="address.0.city"
            ),
            "deceased_datetime": timestamp(patient.get("deceasedDateTime")),
            "family_names": each(patient.get("name"), "family", text) or [],
            "nhs_number": text(
                at(
                    _find_by_suffix(
                        patient.get("identifier"), "system", "/Id/nhs-number"
                    ),
                    "value",
                )
            ),
            "ethnic_category": _first_code(
                at(find_extension("EthnicCategory"), "valueCodeableConcept")
            ),
            "birth_sex": _first_code(
                at(find_extension("BirthSex"), "valueCodeableConcept")
            ),
            "residential_status": _first_code(
                at(find_extension("ResidentialStatus"), "valueCodeableConcept")
            ),
            "interpreter_required": boolean(
                at(find_extension("interpreterRequired"), "valueBoolean")
            ),
            "death_notification_status": _first_code(
                at(status_extension, "valueCodeableConcept")
            ),
        }

    return _project_resources(landed, "Patient", project)


def clinical_observations_sync(landed):
    def project(record):
        return {
            **pick(
                record,
                text,
                "status",
                subject="subject.reference",
                value_unit="valueQuantity.unit",
                value_string="valueString",
            ),
            **pick(record, _first_code, "code", value_code="valueCodeableConcept"),
            **pick(record, timestamp, effective_datetime="effectiveDateTime"),
            **pick(
                record,
                timestamp,
                effective_start="effectivePeriod.start",
                effective_end="effectivePeriod.end",
            ),
            **pick(
                record,
                double,
                range_low="referenceRange.0.low.value",
                range_high="referenceRange.0.high.value",
            ),
            "value_quantity": double(at(record, "valueQuantity.value")),
            "value_boolean": boolean(record.get("valueBoolean")),
            "value_integer": integer(record.get("valueInteger")),
            "component_values": each(
                record.get("component"), "valueQuantity.value", double
            )
            or [],
        }

    return _project_resources(landed, "Observation", project)


def clinical_encounters_sync(landed):
    def project(record):
        return {
            **pick(
                record,
                text,
                "status",
                class_code="class.code",
                subject="subject.reference",
            ),
            **pick(
                record, timestamp, period_start="period.start", period_end="period.end"
            ),
            "participants": each(
                record.get("participant"), "individual.reference", text
            )
            or [],
            "diagnoses": each(record.get("diagnosis"), "condition.reference", text)
            or [],
            "diagnosis_ranks": each(record.get("diagnosis"), "rank", integer) or [],
            "locations": each(record.get("location"), "location.reference", text) or [],
            "discharge_code": _first_code(
                at(record, "hospitalization.dischargeDisposition")
            ),
        }

    return _project_resources(landed, "Encounter", project)


def clinical_medications_sync(landed):
    def project(record):
        dosages = record.get("dosageInstruction")
        dispense = record.get("dispenseRequest")
        return {
            **pick(
                record,
                text,
                "status",
                subject="subject.reference",
                authored_on="authoredOn",
            ),
            "medication_code": _first_code(record.get("medicationCodeableConcept")),
            "medication_reference": text(at(record, "medicationReference.reference")),
            "dose_values": each(dosages, "doseAndRate.0.doseQuantity.value", double)
            or [],
            "dose_units": each(dosages, "doseAndRate.0.doseQuantity.unit", text) or [],
            "timing_codes": each(dosages, "timing.code.coding.0.code", text) or [],
            "repeats_allowed": integer(at(dispense, "numberOfRepeatsAllowed")),
            **pick(
                dispense,
                double,
                quantity_value="quantity.value",
                supply_duration="expectedSupplyDuration.value",
            ),
        }

    return _project_resources(landed, "MedicationRequest", project)


def other_resource_overviews(landed):
    """Yield ``((type, id), (status, primary code))`` for each resource in the ten remaining typed FHIR tables."""
    concept_paths = {
        **dict.fromkeys(
            ["Condition", "AllergyIntolerance", "Procedure", "DiagnosticReport"],
            ["code"],
        ),
        **dict.fromkeys(["Device", "DocumentReference"], ["type"]),
        "Immunization": ["vaccineCode"],
        "Coverage": ["type", "class.0.type"],
        "CarePlan": ["category.0", "activity.0.detail.code"],
        "Goal": ["description"],
    }
    for row in _latest_resources(landed, *concept_paths):
        resource_type, resource = row["type"], row["record"]
        status = text(
            resource.get("lifecycleStatus" if resource_type == "Goal" else "status")
        )
        if resource_type in ("Condition", "AllergyIntolerance"):
            status = _first_code(resource.get("clinicalStatus"))
        concept = next(
            filter(None, (at(resource, path) for path in concept_paths[resource_type])),
            None,
        )
        yield (resource_type, row["id"]), (status, _first_code(concept))


def clinical_blood_pressure(landed):
    surnames = {
        f"Patient/{row['id']}": text(at(row["record"], "name.0.family"))
        for row in _latest_resources(landed, "Patient")
    }
    for record in (row["record"] for row in _latest_resources(landed, "Observation")):
        if _first_code(record.get("code")) == "55284-4":
            yield {
                **pick(record, text, "id", subject="subject.reference"),
                **pick(
                    record,
                    double,
                    systolic="component.0.valueQuantity.value",
                    diastolic="component.1.valueQuantity.value",
                ),
                "surname": surnames.get(text(at(record, "subject.reference"))),
                "effective_datetime": timestamp(record.get("effectiveDateTime")),
            }


def _values(dataset, tag):
    return at(dataset.get(tag, dataset.get(tag.lower())), "Value") or [None]


def _extract_tags(dataset, convert, **tags):
    return {column: convert(_values(dataset, tag)[0]) for column, tag in tags.items()}


def imaging_studies_sync(landed):
    def parse_person_name(name):
        component_groups = ("Alphabetic", "Ideographic", "Phonetic")
        return (
            first_non_empty(*map(name.get, component_groups))
            if isinstance(name, dict)
            else text(name)
        )

    rows = (
        _extract_tags(
            study,
            text,
            study_uid="0020000D",
            study_date="00080020",
            study_time="00080030",
        )
        | _extract_tags(
            study,
            text,
            accession_number="00080050",
            patient_id="00100020",
            description="00081030",
        )
        | _extract_tags(
            study, integer, series_count="00201206", instance_count="00201208"
        )
        | _extract_tags(study, parse_person_name, patient_name="00100010")
        | {"modalities": each(at(study.get("00080061"), "Value"), "", text) or None}
        for _, study in landed.records("imaging", "studies")
    )
    return latest(rows, "study_uid", "study_date")


def _study_dates(landed):
    return {
        study["study_uid"]: study["study_date"]
        for study in imaging_studies_sync(landed)
    }


def imaging_series_sync(landed):
    study_dates, rows = _study_dates(landed), []
    for page, series in landed.records("imaging", "series"):
        row = _extract_tags(
            series,
            text,
            series_uid="0020000E",
            study_uid="0020000D",
            study_date="00080020",
            description="0008103E",
        )
        row |= _extract_tags(
            series,
            text,
            modality="00080060",
            body_part="00180015",
            series_date="00080021",
        )
        row |= {
            "study_uid": row["study_uid"] or page["parent_path"],
            "study_date": row["study_date"] or study_dates.get(page["parent_path"]),
        }
        rows.append(row | _extract_tags(series, integer, series_number="00200011"))
    return latest(rows, "series_uid", "study_date")


def imaging_instances_sync(landed):
    study_dates, rows = _study_dates(landed), []
    metadata_by_uid = {
        text(_values(dataset, "00080018")[0]): dataset
        for _, dataset in landed.records("imaging", "metadata")
    }
    for page, instance in landed.records("imaging", "instances"):
        study_uid, series_uid = (piece(page["parent_path"], index) for index in (0, 1))
        row = _extract_tags(
            instance,
            text,
            instance_uid="00080018",
            series_uid="0020000E",
            study_uid="0020000D",
            study_date="00080020",
        )
        row |= {
            "study_uid": row["study_uid"] or study_uid,
            "series_uid": row["series_uid"] or series_uid,
        }
        row |= {"study_date": row["study_date"] or study_dates.get(study_uid)}
        row |= _extract_tags(
            instance, text, class_uid="00080016", content_date="00080023"
        ) | _extract_tags(instance, integer, instance_number="00200013")
        metadata = metadata_by_uid.get(row["instance_uid"], {})
        rows.append(
            row
            | _extract_tags(metadata, text, modality="00080060")
            | _extract_tags(metadata, double, slice_thickness="00180050")
        )
    return latest(rows, "instance_uid", "study_date")


def imaging_ct_slice_profile(landed):
    slices = (row for row in imaging_instances_sync(landed) if row["modality"] == "CT")
    for series_uid, series_slices in group_by(slices, lambda row: row["series_uid"]):
        thicknesses = [row["slice_thickness"] for row in series_slices]
        yield {
            "series_uid": series_uid,
            "instance_count": len(series_slices),
            "thinnest": least(thicknesses),
            "thickest": greatest(thicknesses),
        }


def imaging_files_download(landed):
    images = (
        file
        for file in landed.files("image")
        if file["file_name"].endswith((".dcm", ".jpg"))
    )
    preferred_files = {
        file["parent_path"]: file
        for file in sorted(images, key=lambda file: file["file_name"].endswith(".dcm"))
    }
    instance_keys = {
        (page["parent_path"], text(_values(record, "00080018")[0]))
        for page, record in landed.records("imaging", "instances")
    }
    for path in {"/".join(parts) for parts in instance_keys if None not in parts}:
        file = (
            preferred_files.get(path)
            if all(part.strip(".") for part in path.split("/"))
            else None
        )
        yield {
            "instance_path": path,
            "file_path": file and path + file["file_name"][-4:],
            "byte_count": file and len(file["content"]),
            "sha256": file and hashlib.sha256(file["content"]).hexdigest(),
        }
