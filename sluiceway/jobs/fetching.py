"""Jobs that run the fetch loop end to end. If no fetch function is given, they replay landed API pages."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.json import Json
from sluiceway.functions.sql import filter_array, literal
from sluiceway.jobs.support import PERIOD_START, utc
from sluiceway.operators.relations import broadcast_if_small
from sluiceway.operators.reshape import aggregate, with_columns
from sluiceway.packs import chat, code
from sluiceway.plans.fetching import BulkFetch, WatermarkFetchLoop, DeltaTokenFetchLoop
from sluiceway.plans.readers import computed
from sluiceway.session import collect_bounded
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import BODY, IS_GOOD_PAGE, parse_pages

_MAX_RUNS = 100_000


def chat_fetch_sync(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    fetch: BulkFetch | None = None,
) -> DataFrame:
    """Discover teams and channels, then fetch, land and sync new messages and replies. Return the per-run read log."""
    pages_df = chat.SERVICE.pages(Landing(spark, data_dir).read("api_pages"), ["*"])
    messages_table, replies_table = map(chat.SERVICE.table, ("messages", "replies"))
    fetch = fetch or _make_chat_replay_fetch(pages_df)
    loop = DeltaTokenFetchLoop(
        spark,
        out,
        chat.SERVICE,
        ["teams", "channels"],
        messages_table,
        replies_table,
        chat.DELTA_LINK,
        fetch,
    )
    for run, _ in _list_sync_runs(pages_df, "channels"):
        loop.run(run)
    return loop.reads.read().selectExpr(
        "sync_run",
        "parent_path AS channel_path",
        "read_kind",
        "broken",
        "link AS delta_link",
        "change_count AS message_count",
        "child_count AS reply_count",
    )


def code_fetch_sync(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    fetch: BulkFetch | None = None,
    lookback_seconds: int = 300,
) -> DataFrame:
    """Fetch, land and sync each repository's changed pull requests and their reviews. Return the pull requests."""
    pages_df = code.SERVICE.pages(
        Landing(spark, data_dir).read("api_pages"), ["pulls", "reviews"]
    )
    pulls_table, reviews_table = map(code.SERVICE.table, ("pull_requests", "reviews"))
    pulls_table = replace(
        pulls_table,
        columns=f"repository string, {pulls_table.columns}",
        keys=("repository", "id"),
        required=("repository", "id", "number", "updated_at"),
    )
    reviews_table = replace(
        reviews_table,
        keys=("repository", "pull_number", "id"),
        parents={},
        rules=reviews_table.rules.with_sources(
            {
                "repository": computed("regexp_replace(_scope, '/[^/]*$', '')"),
                "pull_number": computed(
                    "try_cast(substring_index(_scope, '/', -1) AS bigint)"
                ),
            }
        ),
    )
    lookback = timedelta(seconds=lookback_seconds)
    fetch = fetch or _make_code_replay_fetch(pages_df)
    loop = WatermarkFetchLoop(
        spark,
        out,
        code.SERVICE,
        pulls_table,
        reviews_table,
        ["repository", "number"],
        lookback,
        fetch,
    )
    for run, run_start in _list_sync_runs(pages_df, "pulls"):
        loop.run(
            run,
            run_start,
            pages_df.filter(f"endpoint = 'pulls' AND sync_run <= {literal(run)}"),
        )

    fetch_runs_df = aggregate(
        loop.fetched.read(),
        pulls_table.keys,
        {"fetch_runs": "sort_array(collect_set(sync_run))"},
    )
    agg_exprs = {"review_ids": "sort_array(collect_list(id))"}
    review_ids_df = aggregate(
        loop.sync.read(reviews_table.name),
        ["repository", "pull_number AS number"],
        agg_exprs,
    )
    watermarks_df = loop.marks.read().selectExpr(
        "parent_path AS repository", "new_mark AS mark"
    )
    output_columns = ["repository", "id", "number", "state", "updated_at", "fetch_runs"]
    return (
        loop.sync.read(pulls_table.name)
        .join(fetch_runs_df, list(pulls_table.keys))
        .join(review_ids_df, ["repository", "number"], "left")
        .join(watermarks_df, "repository", "left")
        .selectExpr(
            *output_columns, "coalesce(review_ids, array()) AS review_ids", "mark"
        )
    )


def _list_sync_runs(pages_df: DataFrame, endpoint: str) -> list[tuple[int, datetime]]:
    """Return an endpoint's (sync run, start time) pairs in ascending order, or one placeholder run if there are none."""
    run_starts_df = aggregate(
        pages_df.filter(f"endpoint = {literal(endpoint)}"),
        ["sync_run"],
        {"at": "string(min(fetched_at))"},
    )
    return sorted(
        (run, utc(run_start))
        for run, run_start in collect_bounded(run_starts_df, _MAX_RUNS, "sync runs")
    ) or [(0, PERIOD_START)]


def _get_requested_pages(
    pages_df: DataFrame, requests_df: DataFrame, run: int
) -> DataFrame:
    """Join pages landed up to and including ``run`` to the requests on endpoint and parent path."""
    join_key_expr = "struct(endpoint, parent_path) AS scope"
    keyed_requests_df = requests_df.selectExpr(
        join_key_expr,
        *requests_df.drop("request_id", "endpoint", "parent_path").columns,
    )
    return (
        pages_df.filter(f"sync_run <= {literal(run)}")
        .selectExpr("*", join_key_expr)
        .join(broadcast_if_small(keyed_requests_df), "scope")
    )


def _make_chat_replay_fetch(pages_df: DataFrame) -> BulkFetch:
    """Build a fetch function that replays landed chat pages.

    List requests return only the current run's pages. A delta link returns pages from runs after the one that issued it.
    """
    pages_df = with_columns(
        pages_df, {"parent_path": "IF(endpoint = 'teams', NULL, parent_path)"}
    )

    def fetch(requests_df: DataFrame, run: int) -> DataFrame:
        matched_df = _get_requested_pages(pages_df, requests_df, run)
        if "link" in requests_df.columns:
            return matched_df.filter("link IS NULL OR sync_run > link_run")
        return matched_df.filter(f"endpoint = 'replies' OR sync_run = {literal(run)}")

    return fetch


def _make_code_replay_fetch(pages_df: DataFrame) -> BulkFetch:
    """Build a fetch function that replays valid pages, dropping records last updated before the request's ``since``."""

    def fetch(requests_df: DataFrame, run: int) -> DataFrame:
        valid_df = parse_pages(_get_requested_pages(pages_df, requests_df, run)).filter(
            IS_GOOD_PAGE
        )
        if "since" not in requests_df.columns:
            return valid_df
        recent_pulls_expr = filter_array(
            BODY.elements(),
            lambda pull: f"({Json(pull)['updated_at'].timestamp()} < since) IS NOT TRUE",
        )
        return with_columns(
            valid_df, {"body": f"coalesce(to_json({recent_pulls_expr}), body)"}
        )

    return fetch
