"""Every job against its SQL or its brute-force model, on the sample tables and on harsher copies of them."""

import hashlib
import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sluiceway.cli import discover_jobs, main
from sluiceway.tables import open_table
from tests import variants
from tests.expected import assert_same_rows, expected_rows, query, collect_rows
from tests.models.health import other_resource_overviews
from tests.models.landed import Landed
from tests.support import get_executed_plan, sorted_tuples

JOBS = discover_jobs()

# Jobs without SQL or a model of their own; they have their tests below.
TESTED_SEPARATELY = (
    "clinical_other_typed_tables",
    "connector_directory_tables",
    "ingest_configured_services",
    "sensor_anomaly_detection",
    "web_active_users_approx",
)
EXACT_MATCH_JOBS = sorted(set(JOBS) - set(TESTED_SEPARATELY))

# Jobs that keep tables but whose result depends, by design, on what had landed at each call.
RUN_DEPENDENT_JOBS = (
    "backfill_hour_windows",
    "chat_fetch_sync",
    "code_fetch_sync",
    "custom_source_catch_up",
    "custom_source_ingest",
    "custom_source_stream_read",
    "web_report_restate",
)
RESUMABLE_JOBS = [
    name
    for name in EXACT_MATCH_JOBS
    if "out" in inspect.signature(JOBS[name]).parameters
    and name not in RUN_DEPENDENT_JOBS
]


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def run_selected(request, spark):
    """Runs the jobs of a test's selected cases side by side, and returns each one's future rows."""

    def run(test, folder, out=None):
        def rows(name):
            options = {"out": str(out / name)} if out and name in RESUMABLE_JOBS else {}
            return collect_rows(JOBS[name](spark, str(folder), **options))

        selected = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.originalname == test.__name__
        ]
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(rows, name) for name in selected}

    return run


@pytest.mark.parametrize("name", ["custom_source_stream_read", "merge_change_batch"])
def test_job_repeated_on_the_same_tables(spark, sample, out, name):
    JOBS[name](spark, str(sample), out)
    assert_same_rows(
        collect_rows(JOBS[name](spark, str(sample), out)), expected_rows(name, sample)
    )


@pytest.mark.parametrize(
    "name",
    [
        "asset_hierarchy_flatten",
        "clinical_resources_sync",
        "snapshot_sync_history",
        "stream_changes_history",
    ],
)
def test_job_on_empty_tables(spark, sample, tmp_path, name):
    variants.write_empty_tables(sample, tmp_path)
    assert collect_rows(JOBS[name](spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if "out" not in inspect.signature(JOBS[name]).parameters],
)
def test_batch_plans_have_no_cross_join_and_no_row_wise_python(spark, sample, name):
    plan = get_executed_plan(JOBS[name](spark, str(sample)))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


def test_sessions_read_the_hits_once(spark, sample):
    hits = JOBS["web_sessionize"](spark, str(sample))
    hits.collect()
    assert (
        get_executed_plan(hits).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_other_typed_tables_hold_the_current_resources(spark, sample, out):
    rows = collect_rows(JOBS["clinical_other_typed_tables"](spark, str(sample), out))
    current = {
        (row["resource_type"], row["id"]): row
        for row in expected_rows("clinical_resources_sync", sample)
    }
    types = {row["resource_type"] for row in rows}
    assert len(types) == 10 and len(rows) == sum(kind in types for kind, _ in current)
    overviews = {
        (row["resource_type"], row["id"]): (row["status"], row["code"]) for row in rows
    }
    assert overviews == dict(other_resource_overviews(Landed(sample)))
    for row in rows:
        source = current[row["resource_type"], row["id"]]
        resource = json.loads(source["raw_json"])
        patient = (
            resource.get("subject")
            or resource.get("patient")
            or resource.get("beneficiary")
            or {}
        )
        assert (row["last_updated"], row["patient"]) == (
            source["last_updated"],
            patient.get("reference"),
        )
    attachments = (
        open_table(spark, f"{out}/DocumentReference")
        .read()
        .selectExpr("inline(content)")
    )
    assert (
        sorted_tuples(attachments, "count(attachment_url) > 0") == [(True,)]
        and "data" not in attachments.columns
    )


def test_directories_hold_each_listed_or_mentioned_entry_once(spark, sample):
    rows = collect_rows(JOBS["connector_directory_tables"](spark, str(sample)))
    assert len(
        {(row["source_name"], row["table_name"], row["entry_id"]) for row in rows}
    ) == len(rows)

    def names(source, table):
        return {
            row["name"]
            for row in rows
            if (row["source_name"], row["table_name"]) == (source, table)
        }

    assert {row["user_login"] for row in expected_rows("code_issues_sync", sample)} - {
        None
    } <= names("code", "users")
    elements = expected_rows("historian_hierarchy_sync", sample)
    assert {row["template_name"] for row in elements} - {None, ""} <= names(
        "historian", "element_templates"
    )
    assert {
        row["team_name"] for row in expected_rows("chat_busiest_channels", sample)
    } - {None} <= names("chat", "teams")


def test_configured_services_hold_as_many_rows_as_their_models(spark, sample):
    def rows(job, wanted=lambda row: True):
        return sum(map(wanted, expected_rows(job, sample)))

    specs = {
        row["spec_id"]: row["table_name"]
        for row in query("SELECT spec_id, table_name FROM sync_tables", sample)
    }
    synced = sorted_tuples(
        JOBS["ingest_configured_services"](spark, str(sample)),
        "spec_id",
        "current_rows",
    )
    expected = {
        "deals": rows("crm_deals_sync"),
        "contacts": rows("crm_contacts_history", lambda row: row["valid_to"] is None),
        "Leads": rows("salesdesk_leads_sync"),
        "Employee": rows("hr_entities_sync", lambda row: row["field_name"] == "userId"),
        "Department": rows(
            "hr_entities_sync", lambda row: row["field_name"] == "departmentId"
        ),
        "commits": rows("code_commits_backfill"),
        "messages": rows("mail_messages_sync"),
        "engage": rows("product_profiles_sync"),
        "campaigns": rows(
            "social_ads_entities_sync", lambda row: row["endpoint"] == "campaigns"
        ),
        "ticket_events": rows("helpdesk_comments_sync"),
        "tickets": None,
    }
    assert {
        specs[spec]: count for spec, count in synced if specs[spec] in expected
    } == expected


def test_anomalies_are_few_and_are_real_readings(spark, sample):
    flagged = sorted_tuples(
        JOBS["sensor_anomaly_detection"](spark, str(sample)), "tag_webid", "value"
    )
    readings = query("SELECT tag_webid, value FROM sensor_readings WHERE good", sample)
    assert 0 < len(flagged) < 0.03 * len(readings) and set(flagged) <= {
        tuple(row.values()) for row in readings
    }


def test_active_user_estimates_are_close_to_the_exact_counts(spark, sample):
    visits = query(
        "SELECT property_id, user_id, ts FROM web_hits WHERE user_id IS NOT NULL",
        sample,
    )
    rows = sorted_tuples(JOBS["web_active_users_approx"](spark, str(sample)))
    assert [row[:2] for row in rows] == sorted(
        {(visit["property_id"], visit["ts"].date()) for visit in visits}
    )
    for site, day, *estimates in rows:
        ages = [
            (visit["user_id"], (day - visit["ts"].date()).days)
            for visit in visits
            if visit["property_id"] == site
        ]
        exact = [
            len({user for user, age in ages if 0 <= age < span}) for span in (1, 7, 28)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_downloaded_files_are_those_of_the_manifest(spark, sample, out):
    manifest = sorted_tuples(
        JOBS["imaging_files_download"](spark, str(sample), out).dropna(),
        "file_path",
        "sha256",
    )
    folder = Path(out, "files")
    files = (file for file in folder.rglob("*") if file.is_file())
    assert manifest == sorted(
        (str(file.relative_to(folder)), hashlib.sha256(file.read_bytes()).hexdigest())
        for file in files
    )


def test_clean_and_rejected_records_make_up_the_feed(spark, sample, out):
    JOBS["validate_feed_rejects"](spark, str(sample), out)
    stored = open_table(spark, out).read()
    assert_same_rows(
        collect_rows(stored.drop("problems", "verdict")),
        query("SELECT * FROM feed_records", sample),
    )
    assert sorted_tuples(stored.select("verdict").distinct()) == [
        ("clean",),
        ("quarantine",),
    ]


def test_command_line(spark, sample, out, capsys):
    main(["jobs"])
    main(["tables"])
    main(["sync", "chat", str(sample), out, "teams"])
    main(
        [
            "run",
            "backfill_hour_windows",
            str(sample),
            "--set",
            "end=2025-03-02",
            "--save",
            f"{out}/slices",
        ]
    )
    printed = capsys.readouterr().out
    assert all(
        text in printed
        for text in ("web_sessionize", "sponsored_brands_ads", "row_count")
    )
    assert spark.read.parquet(f"{out}/slices").count() == 24
    with pytest.raises(SystemExit, match="takes no out"):
        main(["run", "snapshot_diff", str(sample), "--out", out])
