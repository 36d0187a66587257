"""Jobs for enterprise surveys and self-service polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.json import Json
from sluiceway.operators import polls
from sluiceway.operators.changes import apply_changes
from sluiceway.operators.relations import KeySet
from sluiceway.operators.reshape import aggregate
from sluiceway.packs import poll, survey
from sluiceway.session import new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.streaming.changes import stream_changes
from sluiceway.tables import CurrentTable, KeyedTable

_RESPONSE_CDC_OPTIONS = {
    "keys": ["response_id"],
    "sequence_by": "date_modified",
    "tie_break": ["landing_id"],
}


def survey_responses_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the zipped exports of all surveys into one append-only table, deduplicated by response."""
    responses = survey.sync_responses(Landing(spark, data_dir), out).read(
        "survey_responses"
    )
    metadata_columns = (
        "recorded_date",
        "status",
        "progress",
        "duration",
        "finished",
        "user_language",
    )
    return responses.select(
        "response_id", "survey_id", *metadata_columns, "answer_count"
    )


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the zipped exports into long format, with one row per response and question."""
    return survey.answers(Landing(spark, data_dir).read("export_files"))


def survey_definitions_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync survey definitions, storing their free-form nested fields as JSON strings."""
    definitions = survey.SERVICE.sync(
        Landing(spark, data_dir), out, "survey_definitions"
    ).read("survey_definitions")
    columns = (
        "survey_name",
        "survey_status",
        "owner_id",
        "brand_base_url",
        "question_count",
        "questions",
        "blocks",
    )
    return definitions.select("survey_id", "last_modified", *columns)


def survey_distributions_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync survey distributions with snake_case keys and return one row per leaf field of each stored document."""
    distributions = survey.SERVICE.sync(
        Landing(spark, data_dir), out, "distributions"
    ).read("distributions")
    nodes = distributions.selectExpr("id", f"inline({Json('document').descendants()})")
    value = Json("value")
    leaves = nodes.filter(f"NOT {value.is_object()}")
    return leaves.selectExpr(
        "id", "path AS field_path", f"{value.text()} AS field_value"
    )


def poll_questions_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot each poll's pages and questions from the nested detail payloads and return the questions."""
    sync = poll.SERVICE.sync(
        Landing(spark, data_dir), out, "survey_pages", "survey_questions"
    )
    return sync.read("survey_questions").selectExpr(
        "survey_id",
        "id AS question_id",
        "page_id AS survey_page_id",
        "position AS question_position",
        "family",
        "subtype",
        "CASE WHEN required IS NOT NULL THEN struct(required.text, required.type) END AS required",
        "headings.heading AS headings",
        "answers.choices.id AS choice_ids",
    )


def poll_responses_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert responses and flatten their answers into a child table; updating a response replaces all its answers."""
    root = out or new_work_folder(spark, "poll")
    responses = CurrentTable(spark, f"{root}/responses", **_RESPONSE_CDC_OPTIONS)
    answers = KeyedTable(
        spark, f"{root}/answers", ["response_id", "page_no", "question_no", "answer_no"]
    )

    def replace_answers(batch: DataFrame, label: str) -> None:
        changed_keys = KeySet.of(batch, ["response_id"]) if answers.exists() else None
        answers.restate(
            polls.flatten_answers(responses.read(changed_keys)),
            label,
            scope=changed_keys,
        )

    stream_changes(
        Landing(spark, data_dir).stream("poll_responses"),
        responses,
        ["date_modified"],
        replace_answers,
    )
    return answers.read()


def poll_choice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of respondents per question and answer choice."""
    return polls.choice_rollup(_get_latest_responses(Landing(spark, data_dir)))


def poll_question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answered and skipped counts for each listed question, with exact statistics for numeric answers."""
    landing = Landing(spark, data_dir)
    table = poll.SERVICE.table("survey_questions").narrowed(
        "pages.questions.id", "pages.questions.subtype"
    )
    details = poll.SERVICE.changes(
        poll.SERVICE.newest_listing(landing.read("api_pages"), "details"), table
    )
    question_rows = details.selectExpr(
        "survey_id", "inline(flatten(array_compact(pages.questions)))"
    ).filter("id IS NOT NULL")
    questions = aggregate(
        question_rows,
        ["survey_id", "id AS question_id"],
        {"is_numerical": "bool_or(subtype = 'numerical')"},
    )
    return polls.question_stats(_get_latest_responses(landing), questions)


def _get_latest_responses(landing: Landing) -> DataFrame:
    return apply_changes(
        landing.read("poll_responses").drop("response_status", "landed_at"),
        **_RESPONSE_CDC_OPTIONS,
    )
