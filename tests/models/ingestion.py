"""Reference models for jobs that fetch source data or sync multiple table types."""

import hashlib
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from tests.models import feeds, health, marketing, surveys, workplace
from tests.models.landed import group_by, latest, only
from tests.models.values import at, integer, text, timestamp


def ingest_across_connectors(landed):
    rows_by_destination = {
        "practitioners": [
            r
            for r in health.clinical_resources_sync(landed)
            if r["resource_type"] == "Practitioner"
        ],
        "events": marketing.product_events_sync(landed),
        "installs": [
            row
            for row in marketing.attribution_reports_sync(landed)
            if row["report"] == "installs"
        ],
        "report": marketing.web_report_sync(landed),
        "responses": surveys.survey_responses_sync(landed),
        "threads": workplace.mail_threads_sync(landed),
    }
    return [
        {"destination": name, "current_rows": len(list(rows))}
        for name, rows in rows_by_destination.items()
    ]


def _users(landed):
    for feed_row, record in landed.feed("users"):
        user = {
            name: text(at(record, name))
            for name in ("user_id", "email", "display_name", "status", "plan")
        }
        user |= {
            "updated_at": timestamp(at(record, "updated_at")),
            "sync_run": feed_row["sync_run"],
        }
        if not feed_row["is_delete"] and None not in (
            user["user_id"],
            user["updated_at"],
        ):
            yield user | {"address": at(record, "address")}


def ingest_and_query_by_name(landed):
    versions = dict(
        group_by(
            sorted(_users(landed), key=lambda user: user["updated_at"]),
            lambda user: user["user_id"],
        )
    )
    for order in only(
        feeds.ingest_orders_with_deletes(landed), "order_id user_id amount updated_at"
    ):
        as_of_versions = [
            user
            for user in versions.get(order["user_id"], [])
            if user["updated_at"] <= order["updated_at"]
        ]
        user = as_of_versions[-1] if as_of_versions else {}
        column_mapping = {
            "user_email": "email",
            "user_status": "status",
            "user_valid_from": "updated_at",
        }
        yield order | {
            target: user.get(source) for target, source in column_mapping.items()
        }


def ingest_schema_change(landed):
    valid_rows = []
    for user in _users(landed):
        if user["sync_run"] < 4:
            valid_rows.append(user | {"plan": None, "address_city": None})
        elif user["address"] is None or (
            isinstance(user["address"], dict) and user["address"]
        ):
            valid_rows.append(
                user
                | {"display_name": None, "address_city": text(at(user, "address.city"))}
            )
    columns = "user_id email display_name updated_at plan address_city sync_run"
    return only(latest(valid_rows, "user_id", "updated_at"), columns)


def _as_utc(dt):
    return dt.replace(tzinfo=timezone.utc)


def custom_source_catch_up(landed):
    run_start = datetime(2025, 4, 8, tzinfo=timezone.utc)
    changes = []
    backlog = [
        row
        for row in landed.table("order_changes")
        if _as_utc(row["landed_at"]) <= run_start
    ]
    end, batch_number = None, 0
    while backlog:
        start, end = end, min(
            run_start,
            _as_utc(min(row["landed_at"] for row in backlog)) + timedelta(days=7),
        )
        batch = [row for row in backlog if _as_utc(row["landed_at"]) <= end]
        backlog, batch_number = [
            row for row in backlog if _as_utc(row["landed_at"]) > end
        ], batch_number + 1
        changes += [row | {"gone": True} if row["is_delete"] else row for row in batch]
        yield {
            "batch_no": batch_number,
            "start_offset": start,
            "end_offset": end,
            "row_count": len(batch),
            "rejected_rows": sum(
                None in (row["order_id"], row["updated_at"]) for row in batch
            ),
            "live_orders": len(latest(changes, "order_id", "updated_at")),
        }


def imaging_archive_sync(landed):
    images = (
        file
        for file in landed.files("image")
        if file["file_name"].endswith((".dcm", ".jpg"))
    )
    preferred_files = {
        file["parent_path"]: file
        for file in sorted(images, key=lambda file: file["file_name"].endswith(".dcm"))
    }
    for row in only(
        health.imaging_instances_sync(landed),
        "study_uid series_uid instance_uid study_date",
    ):
        uids = list(row.values())[:3]
        file = (
            preferred_files.get("/".join(uids))
            if all(uid and uid.strip(".") and "/" not in uid for uid in uids)
            else None
        )
        yield row | {
            "file_path": file and file["parent_path"] + file["file_name"][-4:],
            "sha256": file and hashlib.sha256(file["content"]).hexdigest(),
        }


def chat_fetch_sync(landed):
    pages_by_request = dict(
        group_by(
            landed.pages("chat"), lambda page: (page["endpoint"], page["parent_path"])
        )
    )
    checkpoints = {}

    def fetch_pages(endpoint, path, after_run, run):
        return [
            page
            for page in pages_by_request.get((endpoint, path), [])
            if after_run < page["sync_run"] <= run
        ]

    def extract_ids(pages, predicate=lambda record: True):
        return {
            text(record.get("id"))
            for page in pages
            for record in page["records"]
            if predicate(record)
        } - {None}

    for run in sorted({page["sync_run"] for page in landed.pages("chat", "channels")}):
        teams = extract_ids(
            page for page in landed.pages("chat", "teams") if page["sync_run"] == run
        )
        for path in {
            f"{team}/{channel}"
            for team in teams
            for channel in extract_ids(fetch_pages("channels", team, run - 1, run))
        }:
            delta_link, checkpoint_run = checkpoints.get(path, (None, 0))
            pages = fetch_pages("messages", path, checkpoint_run, run)
            changed_ids = extract_ids(pages, lambda record: "@removed" not in record)
            reply_pages = [
                page
                for message_id in changed_ids
                for page in fetch_pages("replies", f"{path}/{message_id}", 0, run)
            ]
            attempts_by_page = group_by(
                pages, lambda page: (page["request_id"], page["page_token"])
            )
            has_failed_page = any(
                not any(page["good"] for page in attempts)
                for _, attempts in attempts_by_page
            )
            for page in pages:
                if (
                    not has_failed_page
                    and isinstance(page["body"], dict)
                    and page["body"].get("@odata.deltaLink") is not None
                ):
                    checkpoints[path] = (
                        text(page["body"]["@odata.deltaLink"]),
                        page["sync_run"],
                    )
            yield {
                "sync_run": run,
                "channel_path": path,
                "read_kind": "full" if delta_link is None else "delta",
                "broken": has_failed_page,
                "delta_link": checkpoints.get(path, [None])[0],
                "message_count": len(extract_ids(pages)),
                "reply_count": len(extract_ids(reply_pages)),
            }


def code_fetch_sync(landed):
    watermarks = {}
    fetched_pulls = []
    fetch_runs = defaultdict(set)
    review_ids = defaultdict(set)
    for run, pages in sorted(
        group_by(landed.pages("code", "pulls"), lambda page: page["sync_run"])
    ):
        run_start = _as_utc(min(page["fetched_at"] for page in pages))
        previous_watermarks = dict(watermarks)
        requested_paths = set()
        for page, record in landed.records("code", "pulls"):
            repository = page["parent_path"]
            updated_at = timestamp(record.get("updated_at"))
            pull = {
                "repository": repository,
                "id": integer(record.get("id")),
                "number": integer(record.get("number")),
            }
            if page["sync_run"] > run or None in (*pull.values(), updated_at):
                continue
            if (
                repository not in previous_watermarks
                or updated_at
                >= previous_watermarks[repository] - timedelta(seconds=300)
            ):
                state = text(record.get("state"))
                fetched_pulls.append(
                    pull
                    | {
                        "state": state,
                        "updated_at": updated_at,
                        "page": page["page_id"],
                    }
                )
                fetch_runs[repository, pull["id"]].add(run)
                requested_paths.add(f"{repository}/{pull['number']}")
                watermarks[repository] = max(
                    filter(
                        None, [watermarks.get(repository), min(updated_at, run_start)]
                    )
                )
        for page, record in landed.records("code", "reviews"):
            if page["sync_run"] <= run and page["parent_path"] in requested_paths:
                review_ids[page["parent_path"]].add(integer(record.get("id")))
    latest_pulls = latest(
        sorted(fetched_pulls, key=lambda pull: pull["page"]),
        "repository id",
        "updated_at",
    )
    for pull in only(latest_pulls, "repository id number state updated_at"):
        yield pull | {
            "fetch_runs": sorted(fetch_runs[pull["repository"], pull["id"]]),
            "review_ids": sorted(
                review_ids[f"{pull['repository']}/{pull['number']}"] - {None}
            ),
            "mark": watermarks[pull["repository"]],
        }
