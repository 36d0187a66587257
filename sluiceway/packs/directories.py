"""Directories: small lookup tables of users, groups, labels, templates and units referenced by other tables.

A directory is loaded from its own list endpoint where possible. If the collector does not fetch that endpoint,
the entries are inferred from the records that mention them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from sluiceway.functions.json import Json
from sluiceway.functions.sql import literal, is_in, quote, struct, transform
from sluiceway.functions.text import path_segment, strip
from sluiceway.operators.changes import keep_last
from sluiceway.operators.reshape import union_all
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.session import run_concurrently
from sluiceway.sources.landing import Landing
from sluiceway.sources.records import LANDING_ORDER, RECORD
from sluiceway.tables import Table

_NAME_COLUMNS = ("name", "displayName", "title", "login", "username", "email")

# Snapshot endpoints excluded because they hold a service's primary content rather than lookup data.
_CONTENT_LISTINGS = """drive/files historian/elements historian/table_rows poll/details product/cohort_members
    salesdesk/Campaigns_Leads salesdesk/Quotes social_ads/campaign_groups social_ads/campaigns
    social_ads/creatives""".split()


class MentionSource(NamedTuple):
    """The endpoints and record fields that reference a directory's entries.

    :param entries: SQL for an array of variants, either objects with ``id_key`` and ``name_key`` or plain names.
    """

    directory: str
    endpoints: Sequence[str]
    entries: str
    id_key: str | None = None
    name_key: str | None = None


def _as_variant_array(expr: str) -> str:
    return f"array(CAST({expr} AS variant))"


def _entries_at_paths(*paths: str) -> str:
    return f"flatten(array_compact(array({', '.join(RECORD.at(path).as_list() for path in paths)})))"


_CODE_ITEMS = ("issues", "pulls", "comments")

MENTIONS: Mapping[str, Sequence[MentionSource]] = {
    "code": (
        MentionSource(
            "users",
            (*_CODE_ITEMS, "commits", "reviews"),
            _entries_at_paths("user", "author", "assignees"),
            "id",
            "login",
        ),
        MentionSource(
            "repositories", (*_CODE_ITEMS, "commits"), _as_variant_array("_scope")
        ),
        MentionSource(
            "organizations",
            (*_CODE_ITEMS, "commits"),
            _as_variant_array(path_segment("_scope", 0)),
        ),
        MentionSource(
            "labels", _CODE_ITEMS, _entries_at_paths("labels"), "name", "name"
        ),
    ),
    "mail": (
        MentionSource("labels", ("messages",), _entries_at_paths("labelIds")),
        MentionSource("profile", ("messages",), _as_variant_array("_scope")),
    ),
    "chat": (
        MentionSource(
            "members",
            ("messages", "replies"),
            _entries_at_paths("from.user"),
            "id",
            "displayName",
        ),
    ),
    "helpdesk": (
        MentionSource(
            "users", ("tickets",), _entries_at_paths("requester_id", "assignee_id")
        ),
        MentionSource(
            "organizations", ("tickets",), _entries_at_paths("organization_id")
        ),
        MentionSource("tags", ("tickets",), _entries_at_paths("tags")),
    ),
    "salesdesk": (
        MentionSource("Users", ("Leads",), _entries_at_paths("Owner"), "id", "name"),
    ),
    "retail_ads": (
        MentionSource("profiles", ("campaigns",), _as_variant_array("_scope")),
    ),
    "social_ads": (
        MentionSource(
            "ad_accounts",
            ("campaigns",),
            _entries_at_paths("account", "accountUrn", "sponsoredAccount"),
        ),
    ),
    "survey": (MentionSource("users", ("definitions",), _entries_at_paths("OwnerID")),),
    "historian": (
        MentionSource(
            "units_of_measure",
            ("points",),
            _as_variant_array(strip(RECORD["EngineeringUnits"].text())),
        ),
        MentionSource("tables", ("table_rows",), _as_variant_array("_scope")),
        MentionSource(
            "element_templates", ("elements",), _entries_at_paths("TemplateName")
        ),
        MentionSource("categories", ("elements",), _entries_at_paths("CategoryNames")),
    ),
}


def sync_directories(
    landing: Landing, root: str, services: Mapping[str, Service]
) -> DataFrame:
    """Overwrite all directory tables under ``root`` and return one row per entry.

    Listed directories are written as typed tables in ``<root>/<service>``; inferred ones share ``<root>/mentioned``.
    The result has ``source_name``, ``table_name``, ``entry_id``, ``name``, ``origin`` and the entry as JSON.
    """
    pages_df = landing.read("api_pages")
    listed_tables = _landed_directories(pages_df, services)

    def sync_listed(name: str) -> DataFrame:
        sync = services[name].sync(landing, f"{root}/{name}", *listed_tables[name])
        return union_all(
            _to_directory_entries(sync.read(table.name), name, table)
            for table in listed_tables[name]
        )

    def sync_mentioned() -> DataFrame:
        table = Table(landing.spark, f"{root}/mentioned")
        mention_dfs = [
            _extract_mentions(pages_df, services[name], MENTIONS[name])
            for name in MENTIONS
            if name in services
        ]
        listed_paths = (
            f"{name}/{directory.name}"
            for name in listed_tables
            for directory in listed_tables[name]
        )
        unlisted_df = union_all(mention_dfs).filter(
            "NOT " + is_in("source_name || '/' || table_name", listed_paths)
        )
        latest_df = keep_last(
            unlisted_df,
            ["source_name", "table_name", "entry_id"],
            [*LANDING_ORDER, "entry"],
        )
        table.replace(latest_df.drop(*LANDING_ORDER))
        return table.read()

    return union_all(
        run_concurrently(
            landing.spark,
            [sync_mentioned, *(partial(sync_listed, name) for name in listed_tables)],
        )
    )


def _landed_directories(
    pages_df: DataFrame, services: Mapping[str, Service]
) -> dict[str, list[SourceTable]]:
    """Return the directory tables whose endpoints have landed pages, grouped by service."""
    tables_by_path = {
        f"{name}/{table.endpoint}": (name, table)
        for name, service in services.items()
        for table in service.tables
        if table.mode is Mode.SNAPSHOT
        and f"{name}/{table.endpoint}" not in _CONTENT_LISTINGS
    }
    paths_df = (
        pages_df.selectExpr("source_name || '/' || endpoint AS path")
        .filter(is_in("path", tables_by_path))
        .distinct()
    )
    listed_tables: dict[str, list[SourceTable]] = {}
    for (path,) in sorted(paths_df.collect()):
        name, table = tables_by_path[path]
        listed_tables.setdefault(name, []).append(table)
    return listed_tables


def _to_directory_entries(
    df: DataFrame, source_name: str, table: SourceTable
) -> DataFrame:
    key_exprs = ", ".join(
        f"string({quote(key)})" for key in table.keys if key in df.columns
    )
    name_expr = next(
        (column for column in _NAME_COLUMNS if column in df.columns), "NULL"
    )
    return df.selectExpr(
        f"{literal(source_name)} AS source_name",
        f"{literal(table.name)} AS table_name",
        f"concat_ws('/', {key_exprs}) AS entry_id",
        f"string({name_expr}) AS name",
        "'listed' AS origin",
        "to_json(struct(*)) AS entry",
    )


def _extract_mentions(
    pages_df: DataFrame, service: Service, mentions: Sequence[MentionSource]
) -> DataFrame:
    def build_entries_expr(mention: MentionSource) -> str:
        def to_struct(element: str) -> str:
            entry = Json(element)
            entry_id, name = (
                entry[key] if key else entry
                for key in (mention.id_key, mention.name_key)
            )
            fields = {
                "table_name": literal(mention.directory),
                "entry_id": entry_id.text(),
                "name": name.text(),
            }
            return struct({**fields, "origin": "'mentioned'", "entry": entry.json()})

        return f"CASE WHEN {is_in('_endpoint', mention.endpoints)} THEN {transform(mention.entries, to_struct)} END"

    endpoints = {endpoint for mention in mentions for endpoint in mention.endpoints}
    records_df = service.records(pages_df, *endpoints)
    for table in service.tables:
        # Hierarchies can reference entries at any depth, so flatten their nodes into records.
        if (
            table.mode is Mode.SNAPSHOT
            and table.prepare
            and table.endpoint in endpoints
        ):
            records_df = table.prepare(records_df)
    inline_expr = f"inline(flatten(array_compact(array({', '.join(map(build_entries_expr, mentions))}))))"
    return records_df.selectExpr(
        f"{literal(service.name)} AS source_name", inline_expr, *LANDING_ORDER
    ).filter("entry_id <> ''")
