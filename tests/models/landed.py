"""Readers that load landed tables as Python rows, plus deduplication and SCD helpers shared by the job models."""

from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

from tests.models.values import INVALID, at, loads

_RECORD_LIST_KEYS = {
    "chat": "value",
    "drive": "files",
    "crm": "results",
    "salesdesk": "data",
    "social_ads": "elements",
    "product": "results",
    "web_report": "rows",
    "historian": "Items",
    "survey": "result.elements",
}


def _record_list(source, endpoint, body):
    if endpoint in ("values", "details"):
        return [body]
    if endpoint == "definitions":
        return [at(body, "result")]
    if source == "clinical":
        records = [at(entry, "resource") for entry in at(body, "entry") or []]
    elif source in ("imaging", "code") or (source, endpoint) == ("mail", "messages"):
        records = body
    elif source == "hr":
        records = (
            at(body, "d") if isinstance(at(body, "d"), list) else at(body, "d.results")
        )
    elif endpoint == "cohorts":
        records = body if isinstance(body, list) else at(body, "cohorts")
    else:
        records = at(body, _RECORD_LIST_KEYS.get(source, endpoint))
    return (
        [record for record in records if isinstance(record, dict)]
        if isinstance(records, list)
        else []
    )


class Landed:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return sorted(rows, key=lambda row: next(iter(row.values())))

    @cache
    def all_pages(self):
        pages = []
        for row in self.table("api_pages"):
            body = loads(row["body"]) if row["http_status"] == 200 else INVALID
            is_valid = body is not INVALID
            records = (
                _record_list(row["source_name"], row["endpoint"], body)
                if is_valid
                else []
            )
            pages.append(row | {"good": is_valid, "body": body, "records": records})
        return pages

    def pages(self, source, *endpoints):
        return [
            p
            for p in self.all_pages()
            if p["source_name"] == source
            and (not endpoints or p["endpoint"] in endpoints)
        ]

    def records(self, source, *endpoints):
        """Return ``(page, record)`` pairs in ingestion order."""
        return [
            (page, record)
            for page in self.pages(source, *endpoints)
            for record in page["records"]
        ]

    def listing(self, source, endpoint):
        latest_run = max(
            (page["sync_run"] for page in self.pages(source, endpoint)), default=None
        )
        return [
            (page, record)
            for page, record in self.records(source, endpoint)
            if page["sync_run"] == latest_run
        ]

    def files(self, kind):
        files = self.table("export_files")
        return [
            f
            for f in files
            if f["kind"] == kind
            and f["http_status"] == 200
            and f["content"] is not None
        ]

    def feed(self, table):
        """Return ``(feed row, parsed payload)`` pairs for the given table."""
        return [
            (row, loads(row["payload"]))
            for row in self.table("feed_records")
            if row["table_name"] == table
        ]


def _key(row, keys):
    return tuple(row[name] for name in keys.split())


def last_landed(rows, keys, required=None):
    valid_rows = (
        row
        for row in rows
        if None not in _key(row, keys if required is None else required)
    )
    return list({_key(row, keys): row for row in valid_rows}.values())


def first_landed(rows, keys):
    return last_landed(reversed(list(rows)), keys)


def latest(rows, keys, cursor):
    """Return the row with the highest cursor value for each key, omitting deleted keys.

    Ties go to a tombstone (a row marked ``gone``), then to the last row in input order.
    """
    ordered = sorted(
        (row for row in rows if row[cursor] is not None),
        key=lambda row: (row[cursor], "gone" in row),
    )
    return [row for row in last_landed(ordered, keys) if "gone" not in row]


def history(rows, key):
    """Yield SCD Type 2 versions from rows with a ``valid_from``, breaking ties as in :func:`latest`."""
    changes_by_key = defaultdict(list)
    for row in last_landed(
        sorted(rows, key=lambda row: "gone" in row), f"{key} valid_from"
    ):
        changes_by_key[row[key]].append(row)
    for changes in changes_by_key.values():
        changes.sort(key=lambda row: row["valid_from"])
        end_times = [row["valid_from"] for row in changes[1:]] + [None]
        yield from (
            row | {"valid_to": end_time}
            for row, end_time in zip(changes, end_times)
            if "gone" not in row
        )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def least(values):
    return min((value for value in values if value is not None), default=None)


def only(rows, columns):
    return [{name: row[name] for name in columns.split()} for row in rows]
