"""Enterprise survey source: zipped response exports, definitions, mailings and contact directories.

The API's camelCase field names are mapped to snake_case columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from sluiceway.functions import text
from sluiceway.functions.json import Json, parse
from sluiceway.functions.sql import (
    filter_array,
    first_non_empty,
    let,
    is_in,
    quote,
    struct,
    transform,
)
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.operators.reshape import aggregate, evaluate_once
from sluiceway.plans.readers import (
    as_json,
    camel_case,
    computed,
    from_scope,
    pascal_case,
)
from sluiceway.plans.service import Export, Service
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.exports import zip_records
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD
from sluiceway.tables import CurrentTable

# Response metadata fields, which an export may put at the top level or inside ``values``.
METADATA = {
    "recorded_date": "timestamp",
    "start_date": "timestamp",
    "end_date": "timestamp",
    "status": "bigint",
    "ip_address": "string",
    "progress": "bigint",
    "duration": "bigint",
    "finished": "boolean",
    "distribution_channel": "string",
    "user_language": "string",
    "location_latitude": "string",
    "location_longitude": "string",
}
_METADATA_KEYS = ("responseId", "surveyId", "_recordId", *map(camel_case, METADATA))

# Free-form sections of a survey definition, stored as JSON strings.
_SUBTREES = (
    "questions",
    "blocks",
    "survey_flow",
    "survey_options",
    "response_sets",
    "scoring",
    "project_info",
)

_CONTACT = """contact_id string, first_name string, last_name string, email string, phone string, ext_ref string,
    language string, unsubscribed boolean"""


def _extract_metadata(responses: DataFrame) -> DataFrame:
    """Extract metadata structs from the top level of each response and from ``values``, in one pass each."""
    schema = (
        "struct<" + ", ".join(f"{quote(key)} variant" for key in _METADATA_KEYS) + ">"
    )
    return evaluate_once(
        responses,
        {"_top": RECORD.cast(schema), "_values": RECORD["values"].cast(schema)},
    )


def _get_values_entry(key: str) -> Json:
    """Return an entry from ``values``, or its ``textEntry`` field if the entry is an object."""
    entry = Json(f"_values.{quote(key)}")
    return Json(
        f"IF({entry.is_object()}, {entry['textEntry'].variant()}, {entry.variant()})"
    )


def _metadata(key: str) -> Json:
    top_level = Json(f"_top.{quote(key)}")
    return Json(
        f"IF({top_level.is_set()}, {top_level.variant()}, {_get_values_entry(key).variant()})"
    )


def _metadata_reader(column: str) -> FieldReader:
    return lambda _response, convert: let(
        _metadata(camel_case(column)).variant(), lambda value: convert(Json(value))
    )


def _first_id_reader(*candidates: Json) -> FieldReader:
    return computed(first_non_empty(*(candidate.text() for candidate in candidates)))


def _question_keys(keys: str) -> str:
    return filter_array(keys, lambda key: f"NOT {is_in(key, _METADATA_KEYS)}")


def _count_answers(response: Json, _convert: Converter) -> str:
    keys = f"map_keys({response['values'].cast('map<string, struct<>>')})"
    return f"bigint(coalesce(array_size({_question_keys(keys)}), 0))"


def _read_answers(response: Json, _convert: Converter) -> str:
    """Build a map of snake_case question keys to normalized answers.

    Keys are processed in source order, so the last value is kept when renamed keys collide.
    """

    def normalize_answer(value: str) -> str:
        answer = Json(value)
        text_entry = (
            f"IF({answer.is_object()}, {answer['textEntry'].text()}, {answer.text()})"
        )
        choice_fields = {
            "choice_text": answer["choiceText"].text(),
            "choice_id": answer["choiceId"].text(),
        }
        return struct({**choice_fields, "text_entry": text_entry})

    def build_answer_map(keys: str, values: str) -> str:
        names = transform(keys, text.snake_case)
        answers = transform(
            keys, lambda key: let(f"try_element_at({values}, {key})", normalize_answer)
        )
        return f"CASE WHEN array_size({keys}) > 0 THEN map_from_arrays({names}, {answers}) END"

    source_keys = "json_object_keys(from_json(_raw, '`values` string').`values`)"
    question_keys = f"CASE WHEN {response['values'].is_object()} THEN {_question_keys(source_keys)} END"
    return let(
        question_keys,
        lambda keys: let(response["values"].entries(), partial(build_answer_map, keys)),
    )


RESPONSES = SourceTable(
    "survey_responses",
    f"""response_id string, survey_id string, {", ".join(f"{name} {sql_type}" for name, sql_type in METADATA.items())},
    answer_count bigint, `values` map<string, struct<choice_text string, choice_id string, text_entry string>>,
    labels map<string, string>, displayed_fields array<string>, displayed_values map<string, string>,
    embedded_data map<string, string>""",
    ("response_id",),
    mode=Mode.APPEND,
    endpoint="survey_zip",
    prepare=_extract_metadata,
    rules=MappingRules(
        {
            "response_id": _first_id_reader(
                _metadata("responseId"), _metadata("_recordId")
            ),
            "survey_id": from_scope(),
            "answer_count": _count_answers,
            "values": _read_answers,
            **{column: _metadata_reader(column) for column in METADATA},
        },
        naming=camel_case,
    ),
)


def export_records(files: DataFrame) -> DataFrame:
    """Extract response records from the survey ZIP archives in ``files``."""
    return zip_records(files.filter("kind = 'survey_zip'"), "responses")


def answers(files: DataFrame) -> DataFrame:
    """Return one normalized row per response and question, using the first landed copy of each response."""
    responses = RESPONSES.narrowed("survey_id", "values").evaluate(
        export_records(files)
    )
    exploded = responses.selectExpr(
        "response_id", "survey_id", "explode(`values`) AS (question, answer)"
    )
    return exploded.select("response_id", "question", "survey_id", "answer.*")


def sync_responses(landing: Landing, root: str | None) -> Sync:
    """Append responses from newly landed archives and advance each survey's cursor in ``survey_cursors``.

    The cursor is the survey's latest ``recorded_date``. It does not advance if the survey's last download failed.
    """
    sync = Sync(landing.spark, root, [RESPONSES])
    cursors = CurrentTable(
        landing.spark, sync.path("survey_cursors"), ["survey_id"], "recorded_date"
    )

    def advance_cursors(records: DataFrame, label: str) -> None:
        checked_records = (
            RESPONSES.narrowed("recorded_date")
            .checked(records)
            .filter("_scope IS NOT NULL")
        )
        aggregations = {
            "recorded_date": "max(recorded_date) FILTER (WHERE _problem IS NULL)",
            "failed": "max(_landing_id) <=> max(_landing_id) FILTER (WHERE _position[0] IS NULL)",
        }
        cursor_updates = aggregate(
            checked_records, ["_scope AS survey_id"], aggregations
        )
        cursors.merge(cursor_updates.filter("NOT failed").drop("failed"), label)

    SERVICE.update(landing, sync, advance_cursors)
    return sync


def _keys_to_snake_case(mailings: DataFrame) -> DataFrame:
    """Convert all record keys to snake_case, keeping the original record in ``_written``.

    Keys are renamed in the raw JSON string, because only that preserves their order.
    """
    renamed_record = parse(text.rename_json_keys("_raw", text.snake_case))
    original_df = mailings.withColumnRenamed("_record", "_written")
    return evaluate_once(
        original_df, {"_record": f"IF(_problem IS NULL, {renamed_record}, _written)"}
    )


def _original_field_reader(key: str) -> FieldReader:
    """Build a reader that takes a key or cursor field from the original record to avoid snake_case name collisions."""
    return lambda _record, convert: convert(Json("_written")[key])


def _definition_key(column: str) -> str:
    return pascal_case(column).replace("Id", "ID").replace("Url", "URL")


def _iso_date_reader(key: str) -> FieldReader:
    """Build a date reader that converts epoch milliseconds to ISO 8601 and returns other values as strings."""
    return (
        lambda record, _convert: f"coalesce({text.epoch_millis_to_iso(record[key].integer())}, {record[key].text()})"
    )


def _directory(
    name: str, columns: str, keys: tuple[str, ...], cursor: str | None = None, **sources
) -> SourceTable:
    return SourceTable(
        name, columns, keys, cursor, rules=MappingRules(sources, naming=camel_case)
    )


# Table definitions, with schemas based on the API response fields.
SERVICE = Service(
    "survey",
    Envelope(
        BODY.at("result.elements").elements(),
        singles={"definitions": BODY["result"]},
        texts="IF(endpoint = 'distributions', from_json(body, 'result struct<elements array<string>>'), NULL)"
        ".result.elements",
    ),
    [
        SourceTable(
            "survey_definitions",
            f"""survey_id string, survey_name string, survey_status string, owner_id string, creator_id string,
            brand_id string, brand_base_url string, last_modified timestamp, last_accessed string,
            last_activated string, question_count string, {", ".join(f"{name} string" for name in _SUBTREES)}""",
            ("survey_id",),
            "last_modified",
            endpoint="definitions",
            rules=MappingRules(
                {name: as_json(pascal_case(name)) for name in _SUBTREES},
                naming=_definition_key,
            ),
        ),
        SourceTable(
            "distributions",
            """id string, parent_distribution_id string, owner_id string, organization_id string,
            request_type string, request_status string, send_date timestamp, created_date timestamp,
            modified_date timestamp,
            headers struct<from_email string, from_name string, reply_to_email string, subject string>,
            recipients struct<mailing_list_id string, contact_id string, library_id string, sample_id string>,
            message struct<library_id string, message_id string, message_type string>,
            survey_link struct<survey_id string, expiration_date string, link_type string>,
            stats struct<sent bigint, failed bigint, started bigint, bounced bigint, opened bigint, skipped bigint,
                finished bigint, complaints bigint, blocked bigint>,
            document variant""",
            ("id",),
            "modified_date",
            prepare=_keys_to_snake_case,
            rules=MappingRules(
                {
                    ".id": _original_field_reader("id"),
                    "modified_date": _original_field_reader("modifiedDate"),
                    "document": computed("_record"),
                }
            ),
        ),
        _directory(
            "surveys",
            """id string, name string, owner_id string, is_active boolean, creation_date timestamp,
            last_modified timestamp""",
            ("id",),
            "last_modified",
        ),
        _directory(
            "mailing_lists",
            """mailing_list_id string, name string, owner_id string, creation_date string, last_modified_date string,
            contact_count bigint""",
            ("mailing_list_id",),
            creation_date=_iso_date_reader("creationDate"),
            last_modified_date=_iso_date_reader("lastModifiedDate"),
        ),
        _directory(
            "mailing_list_contacts",
            f"list_id string, {_CONTACT}, mailing_list_unsubscribed boolean, contact_lookup_id string",
            ("list_id", "contact_id"),
            list_id=from_scope(),
        ),
        _directory(
            "directory_contacts",
            f"{_CONTACT}, embedded_data map<string, string>",
            ("contact_id",),
        ),
        _directory(
            "directories",
            """directory_id string, name string, contact_count bigint, is_default boolean,
            deduplication_criteria struct<email boolean, first_name boolean, last_name boolean,
                external_data_reference boolean, phone boolean>""",
            ("directory_id",),
        ),
        _directory(
            "users",
            """id string, username string, email string, first_name string, last_name string, user_type string,
            division_id string, account_status string""",
            ("id",),
        ),
    ],
    exports=[Export(RESPONSES, export_records)],
)
