import re
from datetime import timedelta

from tests.models.landed import (
    first_landed,
    greatest,
    group_by,
    last_landed,
    latest,
    least,
    only,
)
from tests.models.values import (
    EPOCH,
    as_json,
    at,
    boolean,
    each,
    first_non_null,
    integer,
    listed,
    pick,
    piece,
    text,
    timestamp,
)


def _repository(page):
    return {
        "repository_owner": piece(page["parent_path"], 0),
        "repository_name": piece(page["parent_path"], 1),
    }


def code_issues_sync(landed):
    rows = (
        {
            "endpoint": page["endpoint"],
            "label_names": each(record.get("labels"), "name", text),
        }
        | _repository(page)
        | pick(record, integer, "id", "number")
        | pick(record, text, "title", "body", "state", user_login="user.login")
        | pick(record, timestamp, "created_at", "updated_at", "closed_at")
        for page, record in landed.records("code", "issues", "pulls", "comments")
    )
    return latest(rows, "endpoint id", "updated_at")


def code_commits_backfill(landed):
    origin = timestamp("2025-03-01")
    week = timedelta(days=7)
    rows = (
        _repository(page)
        | pick(
            record, text, "sha", message="commit.message", author_login="author.login"
        )
        | pick(
            record,
            text,
            author_name="commit.author.name",
            author_email="commit.author.email",
        )
        | pick(
            record,
            timestamp,
            author_date="commit.author.date",
            committer_date="commit.committer.date",
        )
        for page, record in landed.records("code", "commits")
    )
    for row in first_landed(rows, "sha"):
        yield row | {
            "slice_start": row["committer_date"]
            and origin + (row["committer_date"] - origin) // week * week
        }


def code_reviews_sync(landed):
    pulls = {
        (page["parent_path"], integer(record.get("number")))
        for page, record in landed.records("code", "pulls")
    }
    pulls_by_path = {
        f"{path}/{number}": {"repository": path, "pull_number": number}
        for path, number in pulls
        if None not in (path, number)
    }
    rows = (
        pulls_by_path[page["parent_path"]]
        | pick(record, integer, "id")
        | pick(record, text, "state", "body", user_login="user.login")
        | pick(record, timestamp, "submitted_at")
        for page, record in landed.records("code", "reviews")
        if page["parent_path"] in pulls_by_path
    )
    return first_landed(rows, "id")


def mail_history(landed, change_type):
    for page, record in landed.records("mail", "history"):
        history_id = first_non_null(
            integer(record.get("id")), integer(at(page["body"], "historyId"))
        )
        for message_id in each(record.get(change_type), "message.id", text) or []:
            yield {"id": message_id, "history_id": history_id}


def _fetched_messages(landed):
    for page, record in landed.records("mail", "messages"):
        epoch_ms = integer(record.get("internalDate"))
        yield {
            **pick(record, text, "id", "snippet", thread_id="threadId"),
            **pick(
                record, integer, history_id="historyId", size_estimate="sizeEstimate"
            ),
            "mailbox": page["parent_path"],
            "label_ids": each(record.get("labelIds"), "", text),
            "header_names": each(at(record, "payload.headers"), "name", text),
            "internal_date": (
                None if epoch_ms is None else EPOCH + timedelta(milliseconds=epoch_ms)
            ),
        }


def mail_messages_sync(landed):
    deletes = (row | {"gone": True} for row in mail_history(landed, "messagesDeleted"))
    return latest([*_fetched_messages(landed), *deletes], "id", "history_id")


def mail_threads_sync(landed):
    for thread_id, messages in group_by(
        mail_messages_sync(landed), lambda message: message["thread_id"]
    ):
        messages.sort(
            key=lambda message: (
                message["internal_date"] is not None,
                message["internal_date"] or EPOCH,
                message["id"],
            )
        )
        if thread_id is not None:
            yield {
                "thread_id": thread_id,
                "message_ids": [message["id"] for message in messages],
                "message_count": len(messages),
                "history_id": max(message["history_id"] for message in messages),
                "snippet": messages[-1]["snippet"],
            }


def mail_changed_messages(landed):
    changed_ids = {
        row["id"]
        for row in mail_history(landed, "messagesAdded")
        if (row["history_id"] or 0) > 1_000_000
    }
    rows = (
        row
        for row in latest(_fetched_messages(landed), "id", "history_id")
        if row["id"] in changed_ids
    )
    return only(rows, "id thread_id history_id label_ids snippet")


def chat_messages_sync(landed):
    rows = (
        {
            "endpoint": page["endpoint"],
            "event_detail": as_json(record.get("eventDetail")),
        }
        | {
            name: piece(page["parent_path"], index)
            for index, name in enumerate(("team_id", "channel_id", "parent_message_id"))
        }
        | pick(
            record,
            text,
            "id",
            "subject",
            "importance",
            from_user="from.user.id",
            content="body.content",
        )
        | pick(
            record,
            timestamp,
            created_at="createdDateTime",
            modified_at="lastModifiedDateTime",
        )
        | (
            {"gone": True, "modified_at": page["fetched_at"]}
            if "@removed" in record
            else {}
        )
        for page, record in landed.records("chat", "messages", "replies")
    )
    return latest(rows, "endpoint id", "modified_at")


def _posts(landed, endpoint):
    return [row for row in chat_messages_sync(landed) if row["endpoint"] == endpoint]


def _rank_top_n(rows, limit):
    return [row | {"rank_no": rank} for rank, row in enumerate(rows[:limit], 1)]


def chat_delta_tokens(landed):
    pages = landed.pages("chat", "messages")
    attempts_by_page = group_by(
        pages, lambda page: (page["request_id"], page["page_token"])
    )
    failed_ids = {
        request_id
        for (request_id, _), group in attempts_by_page
        if not any(page["good"] for page in group)
    }
    for channel_path, group in group_by(
        (page for page in pages if page["parent_path"] is not None),
        lambda page: page["parent_path"],
    ):
        valid_pages = (
            page
            for page in group
            if isinstance(page["body"], dict) and page["request_id"] not in failed_ids
        )
        links = [
            (page["page_id"], text(page["body"].get("@odata.deltaLink")))
            for page in valid_pages
        ]
        page_id, link = max(
            (entry for entry in links if entry[1] is not None), default=(None, None)
        )
        request_ids = {page["request_id"] for page in group}
        yield {
            "channel_path": channel_path,
            "delta_link": link,
            "link_page_id": page_id,
            "next_read": "full" if link is None else "delta",
            "whole_reads": len(request_ids - failed_ids),
            "broken_reads": len(request_ids & failed_ids),
        }


def chat_busiest_channels(landed):
    team_names, channel_names = (
        {
            text(record["id"]): text(record.get("displayName"))
            for _, record in landed.listing("chat", endpoint)
            if record.get("id") is not None
        }
        for endpoint in ("teams", "channels")
    )
    groups = group_by(
        _posts(landed, "messages"),
        lambda row: (
            team_names.get(row["team_id"]),
            channel_names.get(row["channel_id"]),
        ),
    )
    sorted_groups = sorted(
        groups,
        key=lambda group: (
            -len(group[1]),
            *((name is None, name) for name in group[0]),
        ),
    )
    rows = [
        {
            "team_name": team,
            "channel_name": channel,
            "message_count": len(messages),
            "oldest_message": least(row["created_at"] for row in messages),
            "latest_message": greatest(row["modified_at"] for row in messages),
        }
        for (team, channel), messages in sorted_groups
    ]
    return _rank_top_n(rows, 20)


def chat_longest_threads(landed):
    replies_by_parent = dict(
        group_by(_posts(landed, "replies"), lambda row: row["parent_message_id"])
    )
    rows = [
        {
            "message_id": message["id"],
            "subject": message["subject"],
            "preview": message["content"] and message["content"][:80],
            "created_at": message["created_at"],
            "reply_count": len(replies_by_parent[message["id"]]),
            "latest_reply": max(
                reply["modified_at"] for reply in replies_by_parent[message["id"]]
            ),
        }
        for message in _posts(landed, "messages")
        if message["id"] in replies_by_parent
    ]
    return _rank_top_n(
        sorted(
            rows,
            key=lambda row: (
                -row["reply_count"],
                EPOCH - row["latest_reply"],
                row["message_id"],
            ),
        ),
        10,
    )


def chat_newest_rows(landed):
    for endpoint in ("messages", "replies"):
        posts = sorted(
            _posts(landed, endpoint),
            key=lambda row: (EPOCH - row["modified_at"], row["id"]),
        )
        rows = [
            row
            | {
                "preview": row["content"] and row["content"][:100],
                "table_rows": len(posts),
            }
            for row in _rank_top_n(posts, 10)
        ]
        yield from only(
            rows, "endpoint rank_no id channel_id preview modified_at table_rows"
        )


def helpdesk_tickets_sync(landed):
    rows = (
        pick(record, integer, "id", "requester_id", "assignee_id", "organization_id")
        | pick(
            record,
            text,
            "subject",
            "description",
            "status",
            "priority",
            via_channel="via.channel",
        )
        | pick(record, timestamp, "created_at", "updated_at")
        | {"tags": each(record.get("tags"), "", text)}
        for _, record in landed.records("helpdesk", "tickets")
    )
    return latest(rows, "id", "updated_at")


def helpdesk_comments_sync(landed):
    rows = (
        pick(event | child, integer, "id", "ticket_id")
        | pick(event | child, timestamp, "created_at", "updated_at")
        | {
            "author_id": integer(child.get("author_id")),
            "body": text(child.get("body")),
            "is_public": boolean(child.get("public")),
        }
        for _, event in landed.records("helpdesk", "ticket_events")
        for child in listed(event.get("child_events")) or []
        if at(child, "event_type") == "Comment"
    )
    return latest(rows, "id", "updated_at")


def drive_files_sync(landed):
    text_by_id = {
        file["parent_path"]: file["content"].decode(errors="replace")
        for file in landed.files("doc_text")
    }
    for file in last_landed(
        (
            record | {"id": text(record.get("id"))}
            for _, record in landed.listing("drive", "files")
        ),
        "id",
    ):
        kind = next(
            (
                kind
                for kind in ("document", "spreadsheet")
                if (text(file.get("mimeType")) or "").endswith(f".{kind}")
            ),
            None,
        )
        if kind and not boolean(file.get("trashed")):
            yield {
                **pick(file, text, "id", "name"),
                **pick(
                    file,
                    timestamp,
                    created_time="createdTime",
                    modified_time="modifiedTime",
                ),
                "kind": kind,
                "content": (
                    (text_by_id.get(file["id"]) or None) if kind == "document" else None
                ),
            }


def sheet_values_sync(landed):
    grids = {
        page["parent_path"]: at(body, "values")
        for page, body in landed.records("drive", "values")
    }
    for spreadsheet_id, grid in grids.items():
        header, *rows = [listed(row) or [] for row in listed(grid) or [[]]]
        for row_index, row in enumerate(rows if spreadsheet_id is not None else [], 2):
            for col_index, raw_name in enumerate(header):
                yield {
                    "spreadsheet_id": spreadsheet_id,
                    "row_index": row_index,
                    "col_index": col_index,
                    "column_name": "_".join(
                        re.findall("[A-Za-z0-9]+", text(raw_name) or "")
                    )
                    or f"_col{col_index}",
                    "cell": text(row[col_index] if col_index < len(row) else None)
                    or "",
                }
