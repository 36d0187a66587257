"""Tests for streams restarted between micro-batches, with late-arriving and duplicate rows."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.packs import chat
from sluiceway.plans.backfill import Backfill
from sluiceway.streaming.changes import get_quarantine_table, stream_changes
from sluiceway.streaming.runner import drain, split_batches_by_arrival
from sluiceway.streaming.sensors import EventWeightedSummary, TimeWeightedSummary
from sluiceway.streaming.sessions import SessionTable
from sluiceway.streaming.tokens import DeltaTokenTable
from sluiceway.tables import HistoryTable, KeyedTable, Table
from tests.support import START, at, frame, sorted_tuples


def make_change(change_id, order_id, hour, is_delete=False):
    return {
        "change_id": change_id,
        "order_id": order_id,
        "updated_at": at(hours=hour),
        "is_delete": is_delete,
    }


def test_batch_retry_after_write_is_idempotent(spark, landing, out):
    for i in range(3):
        landing.land("order_changes", [make_change(i, "a", i)])
    table, labels = Table(spark, out), []

    def write_and_fail_once(batch_df, label):
        table.append(batch_df, label)
        labels.append(label)
        assert len(labels) != 2, "stopped"

    with pytest.raises(StreamingQueryException):
        drain(
            landing.stream("order_changes", max_batch_bytes=1),
            write_and_fail_once,
            f"{out}/_checkpoint",
        )
    drain(
        landing.stream("order_changes", max_batch_bytes=1),
        write_and_fail_once,
        f"{out}/_checkpoint",
    )
    assert labels[1] == labels[2] and len(set(labels)) == 3
    assert sorted_tuples(table.read(), "change_id") == [(0,), (1,), (2,)]


def test_single_file_is_split_into_batches_by_arrival_time(landing, out):
    arrival_times = [None, *(at(hours=hour) for hour in range(7))]
    landing.land(
        "order_changes",
        [make_change(1, "a", 1) | {"landed_at": ts} for ts in arrival_times],
    )
    batch_sizes = []
    batch_handler = split_batches_by_arrival(
        lambda batch_df, _: batch_sizes.append(batch_df.count()), "landed_at", 3
    )
    for _ in range(2):
        drain(landing.stream("order_changes"), batch_handler, f"{out}/position")
    assert batch_sizes == [4, 2, 2]


def test_late_changes_split_scd2_versions_across_restarts(spark, landing, out):
    for changes in (
        [make_change(1, "a", 1), make_change(2, "a", 9)],
        [make_change(3, "a", 5, True), make_change(4, None, 1), make_change(1, "a", 1)],
    ):
        landing.land("order_changes", changes)
        table = HistoryTable(spark, out, ["order_id"], "updated_at", ["change_id"])
        stream_changes(
            landing.stream("order_changes").withColumnRenamed(
                "is_delete", "_is_delete"
            ),
            table,
            ["order_id"],
        )
    assert sorted_tuples(table.read(), "hour(valid_from)", "hour(valid_to)") == [
        (1, 5),
        (9, None),
    ]
    assert sorted_tuples(
        get_quarantine_table(table).read(), "change_id", "_reason"
    ) == [(4, "missing: order_id")]


def test_corrections_recompute_hourly_aggregates_and_interpolated_buckets(
    spark, landing, out
):
    def ingest_and_summarize(*readings):
        rows = [
            {
                "tag_webid": "t",
                "ts": at(minutes=minute),
                "value": value,
                "good": value is not None,
                "ingested_at": at(days=day),
            }
            for minute, value, day in readings
        ]
        landing.land("sensor_readings", rows)
        time_weighted = TimeWeightedSummary(spark, f"{out}/totals")
        event_weighted = EventWeightedSummary(spark, f"{out}/stats")
        for summary in (time_weighted, event_weighted):
            summary.follow(landing.stream("sensor_readings"))
        averages = sorted_tuples(
            time_weighted.read(), "hour(bucket_start)", "total / covered_seconds"
        )
        return averages, sorted_tuples(
            event_weighted.read(), "hour(bucket_start)", "total"
        )

    assert ingest_and_summarize((0, 0.0, 1), (180, 6.0, 1)) == (
        [(0, 1.0), (1, 3.0), (2, 5.0)],
        [(0, 0.0), (3, 6.0)],
    )
    # A late reading, a stale version, and a correction that marks the last reading as bad and shortens the series.
    assert ingest_and_summarize((60, 8.0, 1), (0, 99.0, 0), (180, None, 2)) == (
        [(0, 4.0)],
        [(0, 0.0), (1, 8.0)],
    )


def test_late_hit_merges_two_sessions(spark, landing, out):
    def ingest_and_sessionize(*minutes):
        base_hit = {
            "property_id": "site",
            "user_id": "u",
            "event_name": "scroll",
            "is_key_event": False,
        }
        landing.land(
            "web_hits",
            [
                base_hit
                | {
                    "hit_id": minute,
                    "ts": at(minutes=minute),
                    "page_path": f"/{minute}",
                }
                for minute in minutes
            ],
        )
        table = SessionTable(spark, out)
        table.follow(landing.stream("web_hits"))
        return sorted_tuples(table.read(), "landing_page", "hit_count", "engaged")

    assert ingest_and_sessionize(10, 70, 70) == [("/10", 1, False), ("/70", 1, False)]
    assert ingest_and_sessionize(40, 10, 5) == [("/5", 4, True)]


def test_delta_token_advances_only_after_retry_completes_the_read(spark, landing, out):
    def sync_tokens(*pages):
        landing.land(
            "api_pages",
            [
                landing.page("chat", "messages", body, parent_path="t/c", **columns)
                for body, columns in pages
            ],
        )
        table = DeltaTokenTable(spark, out, chat.DELTA_LINK)
        table.follow(landing.stream("api_pages"))
        return sorted_tuples(
            table.read(), "delta_link", "next_read", "whole_reads", "broken_reads"
        )

    assert sync_tokens(({"@odata.deltaLink": "z"}, {"request_id": 1})) == [
        ("z", "delta", 1, 0)
    ]
    failed_page = (None, {"request_id": 2, "http_status": 500})
    last_page = ({"@odata.deltaLink": "a"}, {"request_id": 2, "page_token": "p2"})
    assert sync_tokens(failed_page, last_page) == [("z", "delta", 1, 1)]
    assert sync_tokens(({}, {"request_id": 2})) == [("a", "delta", 2, 0)]


def test_interrupted_backfill_resumes_and_extends_without_duplicates(
    spark, out, monkeypatch
):
    source_df = frame(
        spark,
        "id int, updated timestamp",
        [(0, START), (1, at(hours=1)), (1, at(hours=1)), (2, at(minutes=150))],
    )

    def run_backfill(hours):
        backfill = Backfill(spark, out, ["id"], "updated", {"copied": "count(id)"})
        backfill.run(source_df, START, at(hours=hours), timedelta(hours=1))
        return backfill

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "append", lambda *_: 1 / 0)
        run_backfill(2)
    for hours in (2, 3, 3):
        backfill = run_backfill(hours)
    assert sorted_tuples(backfill.rows.read(), "id") == [(1,), (2,)]
    assert sorted_tuples(backfill.ledger.read(), "hour(window_start)", "copied") == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]
