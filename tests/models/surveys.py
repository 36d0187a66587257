import io
import re
import statistics
import zipfile

from tests.models.landed import first_landed, group_by, last_landed, latest
from tests.models.values import (
    as_json,
    at,
    boolean,
    each,
    first_non_empty,
    first_non_null,
    integer,
    listed,
    loads,
    pick,
    to_snake_case,
    text,
    timestamp,
)

_METADATA = """responseId surveyId _recordId recordedDate startDate endDate status ipAddress progress duration finished
    distributionChannel userLanguage locationLatitude locationLongitude""".split()


def _responses(landed):
    for file in landed.files("survey_zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            json_bytes = archive.read(
                next(name for name in archive.namelist() if name.endswith(".json"))
            )
        except (zipfile.BadZipFile, StopIteration):
            continue
        for response in (
            at(loads(json_bytes.decode(errors="replace")), "responses") or []
        ):
            if isinstance(response, dict):
                yield file["parent_path"], response, response.get("values") or {}


def _entry(value):
    return value.get("textEntry") if isinstance(value, dict) else value


def survey_responses_sync(landed):
    rows = []
    for survey_id, response, values in _responses(landed):
        metadata = {
            name: first_non_null(response.get(name), _entry(values.get(name)))
            for name in _METADATA
        }
        rows.append(
            {
                "response_id": first_non_empty(
                    metadata["responseId"], metadata["_recordId"]
                ),
                "survey_id": survey_id,
                "recorded_date": timestamp(metadata["recordedDate"]),
                **pick(metadata, integer, "status", "progress", "duration"),
                "finished": boolean(metadata["finished"]),
                "user_language": text(metadata["userLanguage"]),
                "answer_count": len(set(values) - set(_METADATA)),
            }
        )
    return first_landed(rows, "response_id")


def survey_answers_long(landed):
    responses = (
        {
            "response_id": first_non_empty(
                response.get("responseId"),
                *(_entry(values.get(key)) for key in ("responseId", "_recordId"))
            ),
            "survey_id": survey_id,
            "answers": {
                to_snake_case(key): value
                for key, value in values.items()
                if key not in _METADATA
            },
        }
        for survey_id, response, values in _responses(landed)
    )
    for response in first_landed(responses, "response_id"):
        for question, answer in response.pop("answers").items():
            choice = pick(answer, text, choice_text="choiceText", choice_id="choiceId")
            yield response | choice | {
                "question": question,
                "text_entry": text(_entry(answer)),
            }


def survey_definitions_sync(landed):
    rows = (
        pick(
            record,
            text,
            survey_id="SurveyID",
            survey_name="SurveyName",
            survey_status="SurveyStatus",
            owner_id="OwnerID",
        )
        | pick(
            record, text, brand_base_url="BrandBaseURL", question_count="QuestionCount"
        )
        | pick(record, as_json, questions="Questions", blocks="Blocks")
        | pick(record, timestamp, last_modified="LastModified")
        for _, record in landed.records("survey", "definitions")
    )
    return latest(rows, "survey_id", "last_modified")


def survey_distributions_sync(landed):
    def flatten(value, path):
        if not isinstance(value, dict):
            yield ".".join(path), text(value)
            return
        for key, child in {
            to_snake_case(key): child for key, child in value.items()
        }.items():
            yield from flatten(child, [*path, key])

    rows = (
        {
            "id": text(record.get("id")),
            "modified": timestamp(record.get("modifiedDate")),
            "record": record,
        }
        for _, record in landed.records("survey", "distributions")
    )
    for row in latest(rows, "id", "modified"):
        yield from (
            {"id": row["id"], "field_path": path, "field_value": value}
            for path, value in flatten(row["record"], [])
        )


def _without_empty_objects(value):
    if isinstance(value, dict):
        return {
            key: _without_empty_objects(child) for key, child in value.items()
        } or None
    return (
        [_without_empty_objects(element) for element in value]
        if isinstance(value, list)
        else value
    )


def _questions(details):
    return [
        (page, question)
        for page in listed(at(details, "pages")) or []
        for question in listed(at(page, "questions")) or []
    ]


def poll_questions_sync(landed):
    surveys = {
        page["parent_path"]: _without_empty_objects(body)
        for page, body in landed.listing("poll", "details")
    }
    rows = (
        {
            "survey_id": survey_id,
            "survey_page_id": text(at(page, "id")),
            **pick(question, text, "family", "subtype", question_id="id"),
            "question_position": integer(at(question, "position")),
            "required": (
                pick(question["required"], text, "text", "type")
                if isinstance(at(question, "required"), dict)
                else None
            ),
            "headings": each(at(question, "headings"), "heading", text),
            "choice_ids": each(at(question, "answers.choices"), "id", text),
        }
        for survey_id, details in surveys.items()
        for page, question in _questions(details)
    )
    return last_landed(rows, "survey_id question_id")


def poll_question_stats(landed):
    responses_by_survey = dict(
        group_by(
            latest(landed.table("poll_responses"), "response_id", "date_modified"),
            lambda row: row["survey_id"],
        )
    )
    question_versions = [
        (page["parent_path"], question)
        for page, body in landed.listing("poll", "details")
        for _, question in _questions(body)
    ]
    for (survey_id, question_id), group in group_by(
        question_versions, lambda pair: (pair[0], text(at(pair[1], "id")))
    ):
        if survey_id is None or question_id is None:
            continue
        answer_lists = [
            [
                answer
                for _, entry in _questions({"pages": row["answer_pages"]})
                if at(entry, "id") == question_id
                for answer in entry["answers"] or []
            ]
            for row in responses_by_survey.get(survey_id, [])
        ]
        is_numerical = any(
            at(question, "subtype") == "numerical" for _, question in group
        )
        texts = [
            (at(answer, "text") or "").strip(" ")
            for answers in answer_lists
            for answer in answers
            if is_numerical
        ]
        numbers = [
            float(answer_text)
            for answer_text in texts
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", answer_text)
        ]
        aggregations = {
            "min_value": min,
            "max_value": max,
            "mean_value": statistics.fmean,
            "median_value": statistics.median,
        }
        yield {
            "survey_id": survey_id,
            "question_id": question_id,
            "answered": sum(map(bool, answer_lists)),
            "skipped": answer_lists.count([]),
            "number_count": len(numbers),
            **{
                name: aggregate(numbers) if numbers else None
                for name, aggregate in aggregations.items()
            },
            "std_value": statistics.stdev(numbers) if len(numbers) > 1 else None,
        }
