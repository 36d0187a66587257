"""Help desk source: tickets, comments extracted from ticket audit events, and reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json
from sluiceway.operators.conform import FieldReader, MappingRules
from sluiceway.plans.readers import from_locator
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD, explode_nested_records

# Fields that a comment inherits from its audit event when the key is absent from the comment.
_EVENT_FIELDS = ("id", "ticket_id", "created_at", "updated_at")


def _extract_comments(events: DataFrame) -> DataFrame:
    event_columns = {f"_event_{name}": RECORD[name].variant() for name in _EVENT_FIELDS}
    child_events = explode_nested_records(
        events, RECORD["child_events"].as_list(), event_columns
    )
    return child_events.filter(
        f"_problem IS NOT NULL OR {RECORD['event_type'].text()} = 'Comment'"
    )


def _field_with_event_fallback(name: str) -> FieldReader:
    return from_locator(lambda comment: comment[name].or_else(Json(f"_event_{name}")))


def _table(name: str, columns: str, **options) -> SourceTable:
    columns = f"id bigint, {columns}, created_at timestamp, updated_at timestamp"
    return SourceTable(name, columns, ("id",), "updated_at", **options)


# Table schemas mirror the fields returned by the API.
SERVICE = Service(
    "helpdesk",
    Envelope(BODY.lookup("endpoint").elements()),
    [
        _table(
            "tickets",
            """url string, external_id string, via map<string, string>, type string, subject string,
            raw_subject string, description string, priority string, status string, recipient string,
            requester_id bigint, submitter_id bigint, assignee_id bigint, organization_id bigint, group_id bigint,
            collaborator_ids array<bigint>, follower_ids array<bigint>, email_cc_ids array<bigint>,
            forum_topic_id bigint, problem_id bigint, has_incidents boolean, is_public boolean, due_at timestamp,
            tags array<string>, custom_fields array<map<string, string>>, satisfaction_rating map<string, string>,
            sharing_agreement_ids array<bigint>, fields array<map<string, string>>, followup_ids array<bigint>,
            ticket_form_id bigint, brand_id bigint, allow_channelback boolean, allow_attachments boolean,
            from_messaging_channel boolean, generated_timestamp bigint""",
        ),
        _table(
            "ticket_comments",
            """ticket_id bigint, author_id bigint, body string, html_body string, public boolean,
            via map<string, string>, attachments array<map<string, string>>""",
            endpoint="ticket_events",
            prepare=_extract_comments,
            rules=MappingRules(
                {name: _field_with_event_fallback(name) for name in _EVENT_FIELDS}
            ),
        ),
        _table(
            "organizations",
            """url string, external_id string, name string, domain_names array<string>, details string,
            notes string, group_id bigint, shared_tickets boolean, shared_comments boolean, tags array<string>,
            organization_fields map<string, string>""",
        ),
        _table(
            "users",
            """url string, email string, name string, active boolean, alias string, custom_role_id bigint,
            default_group_id bigint, details string, external_id string, iana_time_zone string,
            last_login_at timestamp, locale string, locale_id bigint, moderator boolean, notes string,
            only_private_comments boolean, organization_id bigint, phone string, photo map<string, string>,
            report_csv boolean, restricted_agent boolean, role string, role_type bigint, shared boolean,
            shared_agent boolean, shared_phone_number boolean, signature string, suspended boolean,
            tags array<string>, ticket_restriction string, time_zone string, two_factor_auth_enabled boolean,
            user_fields map<string, string>, verified boolean""",
        ),
        _table(
            "articles",
            """url string, html_url string, author_id bigint, comments_disabled boolean, draft boolean,
            promoted boolean, position bigint, vote_sum bigint, vote_count bigint, section_id bigint, name string,
            title string, source_locale string, locale string, outdated boolean, outdated_locales array<string>,
            edited_at timestamp, user_segment_id bigint, permission_group_id bigint, content_tag_ids array<string>,
            label_names array<string>, body string""",
        ),
        _table(
            "brands",
            """url string, name string, brand_url string, subdomain string, host_mapping string,
            has_help_center boolean, help_center_state string, active boolean, default boolean, is_deleted boolean,
            ticket_form_ids array<bigint>, signature_template string""",
        ),
        _table(
            "groups",
            "url string, name string, deleted boolean, description string, default boolean, is_public boolean",
        ),
        _table(
            "topics",
            """url string, html_url string, name string, description string, position bigint, follower_count bigint,
            community_id bigint, user_segment_id bigint, manageable_by string, user_segment_ids array<bigint>""",
        ),
    ],
)
