import csv
import io
import json
import random
import sys
import zipfile
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from sluiceway.packs import helpdesk
from sluiceway.plans.catalog import TableSpec
from sluiceway.plans.connection import ingest_connection
from sluiceway.sources import paging, replay
from sluiceway.sources.connector import Connection, Connector, TableInfo
from sluiceway.sources.content import fetch_content, save_files
from sluiceway.sources.exports import (
    csv_records,
    jsonl_records,
    read_export_folder,
    zip_records,
)
from sluiceway.sources.paging import Page
from sluiceway.sources.requests import (
    build_child_requests,
    split_time_ranges,
    apply_watermarks,
)
from sluiceway.streaming.changes import get_quarantine_table
from tests.support import at, frame, sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_files(landing, reader, *contents):
    landing.land(
        "export_files", [landing.file("export", None, content) for content in contents]
    )
    rows = sorted_tuples(
        reader(landing.read("export_files")),
        "_landing_id",
        "_position[0]",
        "_problem",
        "to_json(_record)",
    )
    return [error or json.loads(record) for _, _, error, record in rows]


def test_csv_values_round_trip(landing):
    rng, buffer = random.Random(4), io.StringIO()
    rows = [
        ["".join(rng.choices('a,"\r\n é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(200)
    ]
    rows.append(["x" * 200_000, '"' * 50_000, ""])
    csv.writer(buffer).writerows([["Event Time", "B", "c"], *rows])
    expected = [
        {name: cell or None for name, cell in zip(("event_time", "b", "c"), row)}
        for row in rows
    ]
    assert (
        read_files(landing, csv_records, buffer.getvalue().encode("utf-8-sig"))
        == expected
    )


def test_ragged_empty_and_failed_csv_files(landing):
    # The first file deliberately contains an invalid UTF-8 byte.
    actual = read_files(
        landing, csv_records, b'a,b\n1\n\n\xff,5" disk,cut', b"", b"a,b\r\n", None
    )
    assert actual == [
        {"a": "1", "b": None},
        {"a": "\ufffd", "b": '5" disk'},
        "no_content",
    ]


def test_jsonl_splits_only_on_line_feeds(landing):
    # The third line is deliberately truncated.
    lines = '{"a": "x\u2028y"}\r\n \n{"a": \n[1]\n'.encode()
    assert read_files(landing, jsonl_records, lines) == [
        {"a": "x\u2028y"},
        "invalid_json",
        "not_object",
    ]


def make_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", "."), text)
    return buffer.getvalue()


def test_zip_records_reads_first_json_member(landing):
    valid_zip = make_zip(
        readme_txt="hello",
        b_json='{"items": [{"n": 1}, 2]}',
        a_json='{"items": [{"n": 9}]}',
    )
    # Deliberately invalid archives: truncated, missing a JSON member, and containing malformed JSON.
    invalid_zips = (
        valid_zip[:-30],
        make_zip(readme_txt="hello"),
        make_zip(a_json='{"items": [{"n": 1}'),
    )
    actual = read_files(
        landing,
        lambda files_df: zip_records(files_df, "items"),
        valid_zip,
        *invalid_zips,
    )
    assert actual == [
        {"n": 1},
        "not_object",
        "bad_archive",
        "bad_archive",
        "invalid_json",
    ]


def test_export_folder_files_are_parsed_like_landed_files(spark, tmp_path):
    (tmp_path / "exports/app/installs").mkdir(parents=True)
    (tmp_path / "exports/app/installs/day.csv").write_text("Install ID\n7\n")
    records_df = csv_records(
        read_export_folder(spark, str(tmp_path / "exports"), "csv")
    )
    assert sorted_tuples(records_df, "_scope", "to_json(_record)") == [
        ("app/installs", '{"install_id":"7"}')
    ]


def test_fetch_and_save_skip_failed_downloads_and_invalid_paths(spark, tmp_path):
    def fetch(path):
        if "lost" in path:
            raise TimeoutError(path)
        return path.encode()

    paths = ["a/b.dcm", "a/lost.dcm", "../outside", "/absolute", "a//b", None]
    fetched_df = fetch_content(
        frame(spark, "file_path string", [(path,) for path in paths]).coalesce(1),
        "file_path",
        fetch,
    )
    for _ in range(2):
        saved_df = save_files(fetched_df, str(tmp_path / "files"))
        assert [path for path, is_saved in sorted_tuples(saved_df) if is_saved] == [
            "a/b.dcm"
        ]
        assert [
            (file.name, file.read_bytes())
            for file in tmp_path.rglob("*")
            if file.is_file()
        ] == [("b.dcm", b"a/b.dcm")]
    with pytest.raises(Exception, match="Cannot create directory"):
        save_files(fetched_df, str(tmp_path / "files/a/b.dcm/under-a-file")).collect()


def test_pagination_reports_complete_broken_and_loop_outcomes(spark):
    token_chains = {
        "whole": {None: "a", "a": None},
        "gap": {None: "a", "b": None},
        "loop": {None: "a", "a": "b", "b": "a"},
        "down": {},
    }

    def fetch(request, token):
        return Page(f"page {token}", token_chains[request["name"]][token])

    requests_df = frame(
        spark,
        "name string, stored string",
        [*((name, None) for name in token_chains), ("gap", "b")],
    )
    paginated_df = paging.paginate_requests(requests_df, fetch, start_token="stored")
    assert sorted_tuples(
        paging.get_request_outcomes(paginated_df),
        "name",
        "outcome",
        "page_count",
        "resume_token",
    ) == [
        ("down", "broken", 0, None),
        ("gap", "broken", 1, "a"),
        ("gap", "complete", 1, None),
        ("loop", "loop", 3, "a"),
        ("whole", "complete", 2, None),
    ]
    assert sorted_tuples(
        paging.get_fetched_pages(paginated_df).filter("name = 'whole'"),
        "page_no",
        "body",
    ) == [
        (1, "page None"),
        (2, "page a"),
    ]


def test_replay_follows_long_token_chain_across_index_row_groups(spark, monkeypatch):
    monkeypatch.setattr(replay, "_INDEX_ROW_GROUP_BYTES", 16 * 2**10)
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id",
        "7L AS request_id",
        "nullif(string(id), '0') AS page_token",
        "string(id + 1) AS next_token",
        "200 AS http_status",
        "'{}' AS body",
    )
    paginated_df = paging.paginate_requests(
        pages_df.select("request_id").distinct(), replay.make_replay_fetch(pages_df)
    )
    assert sorted_tuples(
        paging.get_request_outcomes(paginated_df),
        "outcome",
        "page_count",
        "resume_token",
    ) == [("broken", 20_000, "20000")]


def test_requests_are_built_from_parents_watermarks_and_time_ranges(spark):
    parents_df = frame(
        spark,
        "owner string, repo string",
        [("a", "known"), ("a", "known"), ("a", "new"), ("a", None)],
    )
    watermarks_df = frame(
        spark,
        "endpoint string, parent_path string, new_mark timestamp",
        [("issues", "a/known", at(hours=5))],
    )
    requests_df = build_child_requests(
        parents_df, "issues", ["owner", "repo"], sync_run=1
    )
    planned_df = split_time_ranges(
        apply_watermarks(requests_df, watermarks_df, at(hours=1), timedelta(hours=1)),
        at(hours=6),
        timedelta(hours=3),
    )
    assert sorted_tuples(planned_df, "parent_path", "hour(since)", "hour(until)") == [
        ("a/known", 4, 6),
        ("a/new", 1, 3),
        ("a/new", 3, 6),
    ]
    assert sorted_tuples(planned_df, "count(DISTINCT request_id)") == [(3,)]


def test_fetched_pages_land_and_sync(spark, landing, out):
    def fetch_page(request, offset):
        if request["parent_path"] == "down":
            raise ConnectionError("no route")
        tickets = [
            {"id": n, "updated_at": "2025-03-01"}
            for n in range(offset, min(offset + 2, 5))
        ]
        return json.dumps({"tickets": tickets}) if tickets else None

    requests_df = frame(
        spark,
        "request_id int, endpoint string, parent_path string",
        [(1, "tickets", None), (2, "tickets", "down")],
    )
    for sync_run in (1, 2):
        paging.land_pages(
            paging.paginate_requests(
                requests_df, paging.make_offset_fetch(fetch_page, first=0, step=2)
            ),
            landing,
            "helpdesk",
            sync_run,
        )
    assert sorted_tuples(
        landing.read("api_pages"),
        "count(DISTINCT page_id)",
        "max_by(sync_run, page_id)",
    ) == [(8, 2)]
    sync = helpdesk.SERVICE.sync(landing, out, "tickets")
    assert sorted_tuples(sync.read("tickets"), "id") == [(n,) for n in range(5)]
    assert (
        sorted_tuples(sync.quarantine.read(), "parent_path", "reason")
        == [("down", "http_error")] * 2
    )


class ShopConnector(Connector):
    """Fake connector that takes its current time from the ``now`` option."""

    CHANGES = (
        {"id": 1, "at": 1},
        {"id": 2, "at": 1},
        {"id": "x", "at": 1},
        {"id": "1", "at": 2},
    )
    DELETES = ({"id": 2, "at": 2},)

    def tables(self):
        return ["orders", "stock"]

    def schema(self, table):
        return "payload string" if table == "orders" else "id int, at int"

    def describe(self, table):
        return (
            TableInfo(["id"], "at", "cdc_with_deletes", "id int, at int")
            if table == "orders"
            else TableInfo(["id"])
        )

    def latest_offset(self, table, start):
        return {"at": int(self.options["now"])}

    def narrow(self, table, filters):
        self.options["only"] = [
            condition.value
            for condition in filters
            if type(condition).__name__ == "EqualTo"
        ]

    def slices(self, table, start=None, end=None):
        return (
            list(range(start.get("at", 0) + 1, end["at"] + 1))
            if end
            else self.options.get("only") or [1, 2, 3]
        )

    def read(self, table, partition):
        if table == "stock":
            assert str(partition) != self.options.get("forbidden")
            return [(partition, min(partition, int(self.options["now"])))]
        records = self.DELETES if self.options.get("deletes") else self.CHANGES
        return [
            pa.record_batch(
                {
                    "payload": pa.array(
                        [json.dumps(r) for r in records if r["at"] == partition],
                        pa.string(),
                    )
                }
            )
        ]


def test_connector_supports_partitioned_reads_and_filter_pushdown(spark):
    connection = Connection(spark, "made_up_shop", ShopConnector, now="9")
    assert sorted_tuples(connection.read("stock"), "spark_partition_id()", "id") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert sorted_tuples(connection.read("stock", forbidden="3").filter("id = 2")) == [
        (2, 2)
    ]
    with pytest.raises(ValueError, match="has no table 'returns'"):
        connection.read("returns")


def test_ingest_connection_syncs_all_tables_and_resumes(spark, out):
    specs = [
        TableSpec("orders"),
        TableSpec(
            "orders",
            "log",
            dest_catalog="main",
            dest_schema="shop",
            scd_type="append_only",
        ),
        TableSpec("stock", scd_type="SCD_TYPE_2"),
    ]
    for now in ("1", "2"):
        connection = Connection(spark, "made_up_shop", ShopConnector, now=now)
        tables = ingest_connection(connection, specs, out)
    assert sorted_tuples(tables["orders"].read()) == [(1, 2)]
    assert sorted_tuples(get_quarantine_table(tables["orders"]).read(), "_reason") == [
        ("bad_value: id",)
    ]
    assert sorted_tuples(tables["main.shop.log"].read()) == [(1, 1), (1, 2), (2, 1)]
    assert sorted_tuples(tables["stock"].read().filter("id < 3")) == [
        (1, 1, 1, None),
        (2, 1, 1, 2),
        (2, 2, 2, None),
    ]
    with pytest.raises(ValueError, match="bad_scd"):
        ingest_connection(connection, [TableSpec("stock", scd_type="SCD_TYPE_3")], out)
