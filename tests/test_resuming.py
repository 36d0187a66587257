"""Tests for rerunning jobs against the same output directory after new data lands or a run is interrupted."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sluiceway.cli import discover_jobs
from sluiceway.packs import chat
from sluiceway.plans.fetching import DeltaTokenFetchLoop, make_bulk_fetch
from sluiceway.sources.paging import Page
from sluiceway.tables import KeyedTable, Table
from tests.expected import assert_same_rows, expected_rows, collect_rows
from tests.support import at, sorted_tuples

JOBS = discover_jobs()
STREAMING_JOBS = (
    "stream_changes_latest",
    "stream_changes_history",
    "sensor_stream_hourly_totals",
    "sensor_stream_hourly_stats",
    "web_sessions_stream",
    "stream_append_dedup",
)
REJECTS_QUERY = (
    "SELECT * FROM order_changes WHERE order_id IS NULL OR updated_at IS NULL"
)


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.001"


def land(sample, folder, table, name, transform):
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        transform(pq.read_table(sample / f"{table}.parquet")),
        folder / f"{table}.parquet/{name}.parquet",
    )


def fail_after_merges(monkeypatch, n_merges):
    """Patch ``KeyedTable.merge`` so that call number ``n_merges`` fails just after its write."""
    original_merge, calls = KeyedTable.merge, []

    def failing_merge(table, changes, label=""):
        original_merge(table, changes, label)
        calls.append(label)
        assert len(calls) != n_merges, "stopped"

    monkeypatch.setattr(KeyedTable, "merge", failing_merge)
    return calls


def test_single_connector_run_commits_multiple_batches(spark, sample, out):
    JOBS["custom_source_stream_read"](
        spark, str(sample), out, run_starts=[at(days=2)], batch_days=14
    )
    assert len(Table(spark, out).commits()) == 3


@pytest.mark.parametrize("name", ["chat_fetch_sync", "code_fetch_sync"])
def test_fetch_loop_resumes_with_new_runs_only(spark, sample, tmp_path, out, name):
    for part, predicate in enumerate(
        [pc.field("sync_run") <= 2, pc.field("sync_run") > 2]
    ):
        land(sample, tmp_path, "api_pages", part, lambda pages: pages.filter(predicate))
        result_df = JOBS[name](spark, str(tmp_path), out)
    assert_same_rows(collect_rows(result_df), expected_rows(name, sample))
    labels = [commit.label for commit in Table(spark, f"{out}/_pages").commits()]
    assert len(labels) == len(set(labels))


def test_custom_fetch_receives_stored_delta_link(spark, out):
    def fetch_page(request, _token):
        if request["endpoint"] != "messages":
            names = ["a", "down"] if request["endpoint"] == "channels" else ["t"]
            return Page(json.dumps({"value": [{"id": name} for name in names]}))
        if request["parent_path"] == "t/down":
            raise TimeoutError
        message = {
            "id": f"after {request['link']}",
            "lastModifiedDateTime": "2025-03-01",
        }
        return Page(json.dumps({"value": [message], "@odata.deltaLink": "next"}))

    tables = map(chat.SERVICE.table, ("messages", "replies"))
    fetch = make_bulk_fetch(fetch_page, "chat", tasks=2)
    loop = DeltaTokenFetchLoop(
        spark, out, chat.SERVICE, ["teams", "channels"], *tables, chat.DELTA_LINK, fetch
    )
    for sync_run in (1, 2, 2):
        loop.run(sync_run)
    assert sorted_tuples(loop.sync.read("messages"), "id") == [
        ("after None",),
        ("after next",),
    ]
    assert sorted_tuples(
        loop.reads.read().filter("sync_run = 2"),
        "parent_path",
        "read_kind",
        "broken",
        "child_count",
    ) == [
        ("t/a", "delta", False, 1),
        ("t/down", "full", True, 0),
    ]


def test_report_is_restated_when_new_hits_land(spark, landing, out):
    def run(hit_id):
        hit = {
            "hit_id": hit_id,
            "property_id": "site",
            "user_id": "u",
            "ts": at(),
            "received_at": at(),
        }
        if hit_id:
            landing.land("web_hits", [hit])
        return sorted_tuples(
            JOBS["web_report_restate"](spark, landing.folder, out),
            "event_count",
            "new_users",
            "run_no",
        )

    assert [run(1), run(2), run(None)] == [[(1, 1, 2)], [(2, 1, 3)], [(2, 1, 3)]]


@pytest.mark.parametrize("name", ["imaging_series_sync", "imaging_instances_sync"])
def test_updated_study_date_propagates_to_child_records(spark, landing, out, name):
    def make_dataset(**tags):
        return {
            tag.removeprefix("t"): {"Value": [value]} for tag, value in tags.items()
        }

    children = [
        make_dataset(t0020000E="a", t00080018="a"),
        make_dataset(t0020000E="b", t00080018="b", t00080020="2024"),
    ]
    landing.land_page("imaging", "series", children, parent_path="study")
    landing.land_page("imaging", "instances", children, parent_path="study/series")
    for date in ("20250101", "20250301"):
        landing.land_page(
            "imaging", "studies", [make_dataset(t0020000D="study", t00080020=date)]
        )
        assert sorted_tuples(JOBS[name](spark, landing.folder, out), "study_date") == [
            ("2024",),
            (date,),
        ]
