"""Jobs for workplace tools: code hosting, mail, chat, help desk and shared drive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.text import epoch_millis_to_timestamp
from sluiceway.jobs.support import union_synced_tables, utc
from sluiceway.operators.ordered import top_n
from sluiceway.operators.relations import enrich, matching
from sluiceway.operators.reshape import aggregate, union_with_source
from sluiceway.packs import chat, code, drive, helpdesk, mail
from sluiceway.session import materialize, new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.streaming.tokens import DeltaTokenTable
from sluiceway.tables import Table


def code_issues_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the issues, pull requests and comments of all repositories into current-state tables."""
    tables = {"issues": "issues", "pulls": "pull_requests", "comments": "comments"}
    sync = code.SERVICE.sync(Landing(spark, data_dir), out, *tables.values())
    columns = [
        "id",
        "repository_owner",
        "repository_name",
        "number",
        "title",
        "body",
        "state",
    ]
    columns += [
        "user.login AS user_login",
        "labels.name AS label_names",
        "created_at",
        "updated_at",
        "closed_at",
    ]
    return union_synced_tables(sync, tables, columns)


def code_commits_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill deduplicated commits, assigning each to a seven-day slice by commit date."""
    weekly_grid = TimeGrid(timedelta(days=7), utc("2025-03-01"))
    commits = code.backfill_commits(Landing(spark, data_dir), out, weekly_grid).read(
        "commits"
    )
    return commits.selectExpr(
        "sha",
        "repository_owner",
        "repository_name",
        *(
            f"commit_{name} AS {name}"
            for name in (
                "message",
                "author_name",
                "author_email",
                "author_date",
                "committer_date",
            )
        ),
        "author.login AS author_login",
        "slice_start",
    )


def code_reviews_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append the reviews of every listed pull request, including the parent pull request's keys."""
    reviews = code.SERVICE.sync(Landing(spark, data_dir), out, "reviews").read(
        "reviews"
    )
    return reviews.selectExpr(
        "id",
        "repository",
        "pull_number",
        "state",
        "body",
        "user.login AS user_login",
        "submitted_at",
    )


def mail_messages_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync mailboxes into a current-state message table, applying deletes from the history log."""
    messages = mail.SERVICE.sync(Landing(spark, data_dir), out, "messages").read(
        "messages"
    )
    return messages.selectExpr(
        "id",
        "mailbox",
        "threadId AS thread_id",
        "historyId AS history_id",
        "labelIds AS label_ids",
        "snippet",
        f"{epoch_millis_to_timestamp('internalDate')} AS internal_date",
        "sizeEstimate AS size_estimate",
        "payload.headers.name AS header_names",
    )


def mail_threads_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync threads into a current-state table. A thread is deleted only when it has no messages left."""
    return mail.sync_threads(Landing(spark, data_dir), out).read()


def mail_changed_messages(
    spark: SparkSession, data_dir: str, start_position: int = 1_000_000
) -> DataFrame:
    """Return the latest record for each message added after ``start_position`` in the history log."""
    pages = Landing(spark, data_dir).read("api_pages")
    added = mail.SERVICE.changes(
        pages, mail.history_entries_table("messagesAdded")
    ).filter(f"historyId > {start_position}")
    messages = mail.SERVICE.read(
        pages, mail.FETCHED_MESSAGES, "threadId", "labelIds", "snippet"
    )
    return matching(messages, added, ["id"]).selectExpr(
        "id",
        "threadId AS thread_id",
        "historyId AS history_id",
        "labelIds AS label_ids",
        "snippet",
    )


def chat_messages_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream messages and replies from change feed pages into current-state tables, applying tombstones."""
    sync = chat.SERVICE.sync(Landing(spark, data_dir), out, "messages", "replies")
    columns = [
        "id",
        "team_id",
        "channel_id",
        "parent_message_id",
        "createdDateTime AS created_at",
    ]
    columns += [
        "lastModifiedDateTime AS modified_at",
        "subject",
        "importance",
        "`from`.user.id AS from_user",
    ]
    columns += ["body.content", "eventDetail AS event_detail"]
    return union_synced_tables(
        sync, {"messages": "messages", "replies": "replies"}, columns
    )


def chat_delta_tokens(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track one delta token per channel, advancing it only after all pages of a read have landed."""
    pages = chat.SERVICE.pages(
        Landing(spark, data_dir).stream("api_pages"), ["messages"]
    )
    tokens = DeltaTokenTable(
        spark, out or new_work_folder(spark, "chat-tokens"), chat.DELTA_LINK
    )
    tokens.follow(pages)
    return tokens.read()


def chat_busiest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channels by current message count, grouped by team and channel name."""
    pages = Landing(spark, data_dir).read("api_pages")
    messages = chat.SERVICE.read(
        pages, "messages", "team_id", "channel_id", "createdDateTime"
    )
    # Pre-aggregate by id so the joins see one row per channel, regardless of message volume.
    activity = aggregate(
        messages,
        ["team_id", "channel_id"],
        {
            "messages": "count(*)",
            "oldest": "min(createdDateTime)",
            "latest": "max(lastModifiedDateTime)",
        },
    )
    for entity in ("team", "channel"):
        name_lookup = chat.SERVICE.read(pages, f"{entity}s", "displayName")
        activity = enrich(
            activity,
            name_lookup,
            {f"{entity}_id": "id"},
            {f"{entity}_name": "displayName"},
        )
    totals = aggregate(
        activity,
        ["team_name", "channel_name"],
        {
            "message_count": "sum(messages)",
            "oldest_message": "min(oldest)",
            "latest_message": "max(latest)",
        },
    )
    return top_n(
        totals,
        ["message_count DESC", "team_name NULLS LAST", "channel_name NULLS LAST"],
        20,
        "rank_no",
    )


def chat_longest_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 current messages by current reply count."""
    pages = Landing(spark, data_dir).read("api_pages")
    reply_stats = aggregate(
        chat.SERVICE.read(pages, "replies", "parent_message_id"),
        ["parent_message_id AS message_id"],
        {"reply_count": "count(*)", "latest_reply": "max(lastModifiedDateTime)"},
    )
    messages = chat.SERVICE.read(
        pages, "messages", "subject", "body.content", "createdDateTime"
    ).selectExpr(
        "id AS message_id",
        "subject",
        "left(body.content, 80) AS preview",
        "createdDateTime AS created_at",
    )
    threads = messages.join(reply_stats, "message_id")
    return top_n(
        threads, ["reply_count DESC", "latest_reply DESC", "message_id"], 10, "rank_no"
    )


def chat_newest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of messages and replies: return each table's 10 most recently modified rows and row count."""
    pages = Landing(spark, data_dir).read("api_pages")

    def read_posts(table: str) -> DataFrame:
        return chat.SERVICE.read(pages, table, "channel_id", "body.content").selectExpr(
            "id",
            "channel_id",
            "left(body.content, 100) AS preview",
            "lastModifiedDateTime AS modified_at",
        )

    # The ranking and the counts both use this narrow projection, so materialize it to parse the pages only once.
    posts = materialize(
        union_with_source(
            {table: read_posts(table) for table in ("messages", "replies")}, "endpoint"
        ),
        "posts",
    )
    latest_posts = top_n(
        posts, ["modified_at DESC", "id"], 10, "rank_no", per=["endpoint"]
    )
    return latest_posts.join(
        aggregate(posts, ["endpoint"], {"table_rows": "count(*)"}), "endpoint"
    )


def helpdesk_tickets_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync support tickets from incremental export pages into a typed current-state table."""
    tickets = helpdesk.SERVICE.sync(Landing(spark, data_dir), out, "tickets").read(
        "tickets"
    )
    columns = [
        "id",
        "subject",
        "description",
        "status",
        "priority",
        "requester_id",
        "assignee_id",
        "organization_id",
    ]
    return tickets.selectExpr(
        *columns, "via['channel'] AS via_channel", "tags", "created_at", "updated_at"
    )


def helpdesk_comments_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract comments from ticket audit events into a current-state table."""
    comments = helpdesk.SERVICE.sync(
        Landing(spark, data_dir), out, "ticket_comments"
    ).read("ticket_comments")
    return comments.selectExpr(
        "id",
        "ticket_id",
        "author_id",
        "body",
        "public AS is_public",
        "created_at",
        "updated_at",
    )


def drive_files_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the drive's documents and spreadsheets, attaching each document's text."""
    landing = Landing(spark, data_dir)
    documents = drive.documents_with_text(
        landing.read("export_files").filter("kind = 'doc_text'")
    )
    sync = drive.SERVICE.sync(landing, out, documents, "spreadsheets")
    files = union_with_source(
        {"document": sync.read("documents"), "spreadsheet": sync.read("spreadsheets")},
        "kind",
    )
    return files.selectExpr(
        "id",
        "kind",
        "name",
        "createdTime AS created_time",
        "modifiedTime AS modified_time",
        "content",
    )


def sheet_values_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the table of all spreadsheet cells, taking column names from each sheet's header row.

    To read a single sheet, use ``drive.sheet_table`` (named columns) or ``drive.sheet_rows`` (no header).
    """
    grids = drive.SERVICE.read(Landing(spark, data_dir).read("api_pages"), "grids")
    table = Table(spark, out or new_work_folder(spark, "sheet-values"))
    table.replace(drive.sheet_cells(grids))
    return table.read()
