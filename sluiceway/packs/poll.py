"""Self-service polling source: surveys, pages, questions, responses and account directories.

The API returns ``{}`` for missing values, which is read as null at any nesting level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.operators.changes import keep_last
from sluiceway.operators.conform import MappingRules
from sluiceway.operators.reshape import explode_with_position
from sluiceway.plans.readers import from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.pages import BODY, Envelope

_CHOICES = "array<struct<id string, position bigint, text string, visible boolean, is_na boolean, weight bigint>>"
_PAGE = "id string, title string, description string, position bigint, question_count bigint, href string"
_QUESTION = f"""id string, position bigint, visible boolean, family string, subtype string,
    headings array<struct<heading string>>, href string, sorting struct<type string, ignore_last boolean>,
    required struct<text string, type string, amount string>,
    validation struct<type string, text string, min string, max string, sum bigint, sum_text string>,
    forced_ranking boolean,
    answers struct<choices {_CHOICES}, rows {_CHOICES}, cols {_CHOICES},
        other struct<id string, text string, visible boolean, is_answer_choice boolean, position bigint>>"""
_ANSWER = """choice_id string, choice_metadata struct<weight bigint>, row_id string, col_id string, other_id string,
    text string, download_url string, content_type string, tag_data array<string>"""
_DATES = "date_created timestamp, date_modified timestamp"

_RULES = MappingRules(
    {".survey_id": from_scope(), ".group_id": from_scope()}, empty_object_is_null=True
)


def _extract_pages(details: DataFrame) -> DataFrame:
    pages = explode_with_position(
        details, "pages", ["survey_id"], "_page_no", "page"
    ).filter("page.id IS NOT NULL")
    return keep_last(pages, ["survey_id", "page.id"], ["_page_no"]).select(
        "survey_id", "page.*"
    )


def _extract_questions(details: DataFrame) -> DataFrame:
    pages = explode_with_position(details, "pages", ["survey_id"], "_page_no", "page")
    page_columns = ["survey_id", "_page_no", "page.id AS page_id"]
    questions = explode_with_position(
        pages, "page.questions", page_columns, "_question_no", "question"
    )
    valid_questions = questions.filter("question.id IS NOT NULL")
    deduplicated = keep_last(
        valid_questions, ["survey_id", "question.id"], ["_page_no", "_question_no"]
    )
    return deduplicated.select("survey_id", "page_id", "question.*")


def _table(
    name: str, columns: str, keys: tuple[str, ...] = ("id",), **options
) -> SourceTable:
    return SourceTable(name, columns, keys, rules=_RULES, **options)


# Table definitions, with schemas based on the API response fields.
SERVICE = Service(
    "poll",
    Envelope(BODY["data"].elements(), singles={"details": BODY, "users": BODY}),
    [
        _table(
            "survey_pages",
            f"survey_id string, pages array<struct<{_PAGE}>>",
            ("survey_id",),
            endpoint="details",
            derive=_extract_pages,
        ),
        _table(
            "survey_questions",
            f"survey_id string, pages array<struct<id string, questions array<struct<{_QUESTION}>>>>",
            ("survey_id",),
            endpoint="details",
            derive=_extract_questions,
        ),
        _table(
            "surveys",
            f"""id string, title string, nickname string, href string, folder_id string, category string,
            language string, question_count bigint, page_count bigint, {_DATES}, response_count bigint,
            buttons_text struct<next_button string, prev_button string, done_button string, exit_button string>,
            is_owner boolean, footer boolean, custom_variables map<string, string>, preview string, edit_url string,
            collect_url string, analyze_url string, summary_url string""",
            cursor="date_modified",
        ),
        _table(
            "survey_responses",
            f"""id string, survey_id string, recipient_id string, collector_id string, custom_value string,
            edit_url string, analyze_url string, total_time bigint, {_DATES}, response_status string,
            collection_mode string, ip_address string, logic_path struct<path array<string>>,
            metadata struct<contact struct<first_name string, last_name string, email string>>,
            page_path array<string>,
            pages array<struct<id string,
                questions array<struct<id string, variable_id string, answers array<struct<{_ANSWER}>>>>>>""",
            cursor="date_modified",
        ),
        _table(
            "collectors",
            f"""id string, survey_id string, name string, type string, status string, redirect_url string,
            thank_you_page struct<is_enabled boolean, message string>, response_count bigint, {_DATES}, url string,
            href string""",
            cursor="date_modified",
        ),
        _table(
            "survey_rollups",
            """id string, survey_id string, family string, subtype string, href string,
            summary array<map<string, string>>""",
        ),
        _table(
            "survey_folders", "id string, title string, num_surveys bigint, href string"
        ),
        _table("survey_categories", "id string, name string"),
        _table(
            "survey_templates",
            """id string, name string, title string, description string, category string, available boolean,
            num_questions bigint, preview_link string, href string""",
        ),
        _table("survey_languages", "id string, name string, native_name string"),
        _table("contact_lists", "id string, name string, href string"),
        _table(
            "contacts",
            """id string, email string, first_name string, last_name string, custom_fields map<string, string>,
            href string""",
        ),
        _table(
            "users",
            """id string, username string, first_name string, last_name string, email string,
            email_verified boolean, account_type string, language string, date_created timestamp,
            date_last_login timestamp, question_types struct<available array<string>>,
            scopes struct<available array<string>, granted array<string>>, sso_connections array<string>,
            features struct<collector_create_limit bigint, email_enabled boolean>, href string""",
        ),
        _table(
            "groups",
            "id string, name string, member_count bigint, max_invites bigint, date_created timestamp, href string",
        ),
        _table(
            "group_members",
            """id string, group_id string, username string, email string, type string, status string,
            date_created timestamp, href string""",
            ("group_id", "id"),
        ),
        _table(
            "workgroups",
            """id string, name string, description string, is_visible boolean,
            metadata struct<key string, value string>, created_at timestamp, updated_at timestamp,
            members array<struct<id string, user_id string, email string>>, members_count bigint,
            shares_count bigint, default_role struct<id string, name string>, organization_id string, href string""",
        ),
        _table(
            "webhooks",
            """id string, name string, event_type string, object_type string, object_ids array<string>,
            subscription_url string, href string""",
        ),
        _table(
            "benchmark_bundles",
            """id string, name string, description string, title string,
            details struct<industry string, sample_size bigint>, country_code string, href string""",
        ),
    ],
)
