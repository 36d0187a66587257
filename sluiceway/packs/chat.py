"""Team chat: teams, channels and members, plus messages and replies from the change feed.

A record with an ``@removed`` key is a tombstone: it deletes that ID as of the time the page was fetched.
"""

from __future__ import annotations

from sluiceway.operators.conform import MappingRules
from sluiceway.plans.readers import as_json, from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD

# The final page of a completed read contains the link for the channel's next incremental read.
DELTA_LINK = BODY["@odata.deltaLink"].text()

_IS_REMOVED = RECORD["@removed"].is_written()
_TEAM_SETTINGS = ("memberSettings", "guestSettings", "messagingSettings", "funSettings")
_FREE_FORM_FIELDS = (
    *_TEAM_SETTINGS,
    "policyViolation",
    "eventDetail",
    "messageHistory",
)

_IDENTITY = """struct<application string, device string,
    user struct<id string, displayName string, userIdentityType string>>"""
_MESSAGE = f"""id string, team_id string, channel_id string, parent_message_id string, replyToId string, etag string,
    messageType string, createdDateTime timestamp, lastModifiedDateTime timestamp, lastEditedDateTime string,
    deletedDateTime string, subject string, summary string, importance string, locale string, webUrl string,
    `from` {_IDENTITY}, body struct<contentType string, content string>,
    attachments array<struct<id string, contentType string, contentUrl string, content string, name string,
        thumbnailUrl string>>,
    mentions array<struct<id bigint, mentionText string, mentioned {_IDENTITY}>>,
    reactions array<struct<reactionType string, createdDateTime string, user {_IDENTITY}>>,
    channelIdentity struct<teamId string, channelId string>, policyViolation string, eventDetail string,
    messageHistory string"""

_RULES = MappingRules(
    {
        "team_id": from_scope(0),
        "channel_id": from_scope(1),
        "parent_message_id": from_scope(2),
        "lastModifiedDateTime": lambda record, convert: (
            f"IF({_IS_REMOVED}, _landed_at, {convert(record['lastModifiedDateTime'])})"
        ),
        **{name: as_json(name) for name in _FREE_FORM_FIELDS},
    }
)


def _message_table(name: str) -> SourceTable:
    return SourceTable(
        name,
        _MESSAGE,
        ("id",),
        "lastModifiedDateTime",
        Mode.CDC_WITH_DELETES,
        rules=_RULES,
        delete_when=_IS_REMOVED,
    )


def _directory(name: str, columns: str) -> SourceTable:
    return SourceTable(name, columns, ("id",), rules=_RULES)


# Table definitions, with schemas matching the API response fields.
SERVICE = Service(
    "chat",
    Envelope(BODY["value"].elements()),
    [
        _directory(
            "teams",
            """id string, displayName string, description string, classification string, visibility string,
            webUrl string, isArchived boolean, createdDateTime timestamp, internalId string, tenantId string,
            specialization string, """
            + ", ".join(f"{name} string" for name in _TEAM_SETTINGS),
        ),
        _directory(
            "channels",
            """id string, team_id string, displayName string, description string, email string, webUrl string,
            membershipType string, createdDateTime timestamp, isFavoriteByDefault boolean, isArchived boolean,
            tenantId string""",
        ),
        _directory(
            "members",
            """id string, team_id string, roles array<string>, displayName string, userId string, email string,
            visibleHistoryStartDateTime string, tenantId string""",
        ),
        _message_table("messages"),
        _message_table("replies"),
    ],
)
