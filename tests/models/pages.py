from tests.models.business import archived_records, deleted_leads
from tests.models.landed import greatest, group_by
from tests.models.values import each, text, timestamp
from tests.models.workplace import mail_history


def landed_record_counts(landed):
    keys = ("source_name", "endpoint", "sync_run")
    for key, pages in group_by(
        landed.all_pages(), lambda page: tuple(page[name] for name in keys)
    ):
        valid_pages = [page for page in pages if page["good"]]
        yield dict(zip(keys, key)) | {
            "page_count": len(pages),
            "good_pages": len(valid_pages),
            "record_count": sum(len(page["records"]) for page in valid_pages),
            "last_fetched_at": greatest(page["fetched_at"] for page in valid_pages),
        }


def page_chain_drain(landed):
    for request_id, pages in group_by(
        landed.all_pages(), lambda page: page["request_id"]
    ):
        by_token = {page["page_token"]: page for page in pages if page["good"]}
        token, visited = None, {}
        while token in by_token and token not in visited:
            visited[token] = by_token[token]["page_id"]
            token = by_token[token]["next_token"]
        yield {
            "request_id": request_id,
            "outcome": (
                "broken"
                if token not in by_token
                else "complete" if token is None else "loop"
            ),
            "page_count": len(visited),
            "last_page_id": [None, *visited.values()][-1],
            "resume_token": token,
        }


def high_water_marks(landed):
    def max_updated_at(pages):
        return greatest(
            timestamp(record.get("updated_at"))
            for page in pages
            for record in page["records"]
        )

    pages = landed.pages("code", "issues", "pulls", "comments")
    run = greatest(page["sync_run"] for page in pages)
    for (endpoint, parent), group in group_by(
        pages, lambda page: (page["endpoint"], page["parent_path"])
    ):
        current = [page for page in group if page["sync_run"] == run]
        previous = max_updated_at(page for page in group if page["sync_run"] < run)
        run_max = max_updated_at(current)
        attempts_by_page = group_by(
            current, lambda page: (page["request_id"], page["page_token"])
        )
        failed = not all(
            any(page["good"] for page in attempts) for _, attempts in attempts_by_page
        )
        watermark = (
            previous
            if failed or run_max is None
            else greatest([previous, min(run_max, timestamp("2025-03-31"))])
        )
        yield {
            "endpoint": endpoint,
            "parent_path": parent,
            "previous_mark": previous,
            "run_max": run_max,
            "failed": failed,
            "new_mark": watermark,
        }


def tombstones_all_sources(landed):
    deletes = {
        ("crm", entity): archived_records(landed, entity, "deleted_at")
        for entity in ("deals", "contacts")
    }
    deletes["salesdesk", "Leads"] = deleted_leads(landed, "deleted_at")
    deletes["mail", "messages"] = mail_history(landed, "messagesDeleted")
    for entity in ("messages", "replies"):
        removals = (
            pair for pair in landed.records("chat", entity) if "@removed" in pair[1]
        )
        deletes["chat", entity] = [
            {"id": text(record.get("id")), "deleted_at": page["fetched_at"]}
            for page, record in removals
        ]
    for (source, entity), rows in deletes.items():
        for entity_id, group in group_by(rows, lambda row: row["id"]):
            max_values = {
                name: greatest(row.get(name) for row in group)
                for name in ("deleted_at", "history_id")
            }
            if entity_id is not None and max_values != dict.fromkeys(max_values):
                yield {
                    "source_name": source,
                    "entity": entity,
                    "id": entity_id,
                } | max_values


def filtered_source_reads(landed):
    source_filters = (
        ("code", "issues", "id", lambda record: record.get("state") == "open"),
        (
            "mail",
            "messages",
            "id",
            lambda record: "INBOX" in (each(record.get("labelIds"), "", text) or []),
        ),
        (
            "historian",
            "points",
            "WebId",
            lambda record: (text(record.get("Name")) or "").lower().startswith("te-"),
        ),
    )
    for source, endpoint, id_field, predicate in source_filters:
        matches = [
            (text(record.get(id_field)), page["page_id"])
            for page, record in landed.records(source, endpoint)
            if predicate(record)
        ]
        for record_id, group in group_by(
            (match for match in matches if match[0]), lambda match: match[0]
        ):
            yield {
                "source_name": source,
                "id": record_id,
                "match_count": len(group),
                "last_page_id": group[-1][1],
            }
