"""Mail source: messages, the history log that records their deletion, threads and mailbox settings.

History IDs arrive as variable-length digit strings and are compared numerically.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sluiceway.operators.conform import MappingRules
from sluiceway.operators.relations import KeySet
from sluiceway.operators.reshape import aggregate
from sluiceway.plans.readers import computed, from_scope
from sluiceway.plans.service import Derived, Service
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable, delete_feed
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD, explode_nested_records
from sluiceway.tables import KeyedTable

_PART = """partId string, mimeType string, filename string, headers array<struct<name string, value string>>,
    body struct<attachmentId string, size bigint, data string>"""
_MESSAGE = f"""id string, threadId string, labelIds array<string>, snippet string, historyId bigint,
    internalDate bigint, sizeEstimate bigint, payload struct<{_PART}, parts array<struct<{_PART}>>>"""

# Mailbox settings are split across five responses, each requested as ``<mailbox>/<section>``.
_SETTINGS = {
    "autoForwarding": "enabled boolean, emailAddress string, disposition string",
    "imap": "enabled boolean, autoExpunge boolean, expungeBehavior string, maxFolderSize bigint",
    "pop": "accessWindow string, disposition string",
    "language": "displayLanguage string",
    "vacation": """enableAutoReply boolean, responseSubject string, responseBodyPlainText string,
        responseBodyHtml string, restrictToContacts boolean, restrictToDomain boolean, startTime string,
        endTime string""",
}

_RULES = MappingRules({".mailbox": from_scope()})


def history_entries_table(kind: str) -> SourceTable:
    """Build a table of the messages under ``kind`` in the history log, each with its log record's history ID."""

    def extract_entries(records: DataFrame) -> DataFrame:
        history_id = f"coalesce({RECORD['id'].integer()}, _page_history_id)"
        return explode_nested_records(
            records, RECORD[kind].as_list(), {"_history_id": history_id}
        )

    sources = {"id": "message.id", "historyId": computed("_history_id")}
    return delete_feed(
        "history", "id string, historyId bigint", sources, prepare=extract_entries
    )


def threads(messages: DataFrame) -> DataFrame:
    """Aggregate current messages into one row per thread, with message IDs sorted oldest first."""
    order_by = "internalDate, id"
    return aggregate(
        messages.filter("threadId IS NOT NULL"),
        ["threadId AS thread_id"],
        {
            "message_ids": f"sort_array(collect_list(struct({order_by}))).id",
            "message_count": "count(*)",
            "history_id": "max(historyId)",
            "snippet": f"max_by(snippet, struct({order_by}))",
        },
    )


def sync_threads(landing: Landing, root: str | None) -> KeyedTable:
    """Sync messages and incrementally refresh their threads. A thread is deleted only when it has no messages left."""
    sync = Sync(landing.spark, root, [MESSAGES])
    messages = sync.targets["messages"]
    threads_table = KeyedTable(landing.spark, sync.path("threads"), ["thread_id"])

    def refresh_threads(_records: DataFrame, label: str) -> None:
        if not threads_table.exists():
            threads_table.append(threads(messages.read()), label)
            return
        # Include earlier versions to find the threads that deleted or moved messages previously belonged to.
        versions = messages.stored().selectExpr("id", "threadId AS thread_id")
        affected_thread_keys = KeySet.of(
            KeySet.of(messages.written_by(label), ["id"]).pick(versions), ["thread_id"]
        )
        thread_messages = messages.read(
            KeySet.of(affected_thread_keys.pick(versions), ["id"])
        )
        threads_table.restate(
            affected_thread_keys.pick(threads(thread_messages)),
            label,
            scope=affected_thread_keys,
        )

    SERVICE.update(landing, sync, refresh_threads)
    return threads_table


def _merge_mailbox_settings(sections: DataFrame) -> DataFrame:
    aggregations = {
        name: f"first({name}) FILTER (WHERE section = '{name}')" for name in _SETTINGS
    }
    return aggregate(sections, ["emailAddress"], aggregations)


def _directory(name: str, columns: str, key: str) -> SourceTable:
    return SourceTable(
        name,
        f"mailbox string, {columns}",
        ("mailbox", key),
        rules=_RULES,
        required=(key,),
    )


# FETCHED_MESSAGES holds the latest fetched version of every message; MESSAGES also applies deletes.
FETCHED_MESSAGES = SourceTable(
    "messages", f"{_MESSAGE}, mailbox string", ("id",), "historyId", rules=_RULES
)
MESSAGES = replace(
    FETCHED_MESSAGES,
    mode=Mode.CDC_WITH_DELETES,
    deletes=history_entries_table("messagesDeleted"),
)
THREADS = SourceTable(
    "threads",
    "thread_id string, message_ids array<string>, message_count bigint, history_id bigint, snippet string",
    ("thread_id",),
)

# Table schemas mirror the fields returned by the API.
SERVICE = Service(
    "mail",
    Envelope(
        BODY.lookup("endpoint").elements(),
        lists={
            "messages": BODY.elements(),
            "filters": BODY["filter"].elements(),
            "forwarding_addresses": BODY["forwardingAddresses"].elements(),
            "send_as": BODY["sendAs"].elements(),
        },
        singles={"profile": BODY, "settings": BODY},
        context={"_page_history_id": BODY["historyId"].integer()},
    ),
    [
        MESSAGES,
        _directory(
            "labels",
            """id string, name string, messageListVisibility string, labelListVisibility string, type string,
            messagesTotal bigint, messagesUnread bigint, threadsTotal bigint, threadsUnread bigint,
            color struct<textColor string, backgroundColor string>""",
            "id",
        ),
        _directory("drafts", f"id string, message struct<{_MESSAGE}>", "id"),
        _directory(
            "filters",
            """id string,
            criteria struct<`from` string, `to` string, subject string, query string, negatedQuery string,
                hasAttachment boolean, excludeChats boolean, size bigint, sizeComparison string>,
            action struct<addLabelIds array<string>, removeLabelIds array<string>, forward string>""",
            "id",
        ),
        _directory(
            "forwarding_addresses",
            "forwardingEmail string, verificationStatus string",
            "forwardingEmail",
        ),
        _directory(
            "send_as",
            """sendAsEmail string, displayName string, replyToAddress string, signature string, isPrimary boolean,
            isDefault boolean, treatAsAlias boolean, verificationStatus string,
            smtpMsa struct<host string, port bigint, username string, securityMode string>""",
            "sendAsEmail",
        ),
        _directory(
            "delegates",
            "delegateEmail string, verificationStatus string",
            "delegateEmail",
        ),
        SourceTable(
            "profile",
            "emailAddress string, messagesTotal bigint, threadsTotal bigint, historyId bigint",
            ("emailAddress",),
        ),
        SourceTable(
            "settings",
            "emailAddress string, section string, "
            + ", ".join(
                f"{name} struct<{fields}>" for name, fields in _SETTINGS.items()
            ),
            ("emailAddress", "section"),
            rules=MappingRules(
                {
                    ".emailAddress": from_scope(0),
                    ".section": from_scope(1),
                    **{
                        f".{name}": lambda record, convert: convert(record)
                        for name in _SETTINGS
                    },
                }
            ),
            derive=_merge_mailbox_settings,
        ),
    ],
    derived=[Derived(THREADS, sync_threads)],
)
