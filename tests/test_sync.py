"""Tests for incremental syncs and failure recovery. All records, names and messages are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.functions.fields import Field
from sluiceway.packs import (
    SERVICES,
    chat,
    clinical,
    crm,
    drive,
    helpdesk,
    hr,
    imaging,
    mail,
    salesdesk,
    survey,
)
from sluiceway.plans.ingest import ingest, ingest_services, summarize
from sluiceway.plans.service import IncompleteListingError
from sluiceway.plans.sync import to_folder_name
from sluiceway.tables import EmptyExtract, Table, open_table
from tests.support import sorted_tuples
from tests.test_sources import make_zip


def make_ticket(ticket_id, day, **fields):
    return {"id": ticket_id, "updated_at": f"2025-03-{day:02d}", **fields}


def test_invalid_pages_and_records_are_quarantined_with_reason(landing, out):
    pages = [
        landing.page(
            "helpdesk",
            "tickets",
            {
                "tickets": [
                    make_ticket(1, 1),
                    make_ticket(None, 1),
                    {"id": 2, "updated_at": "soon"},
                    7,
                ]
            },
        ),
        landing.page("helpdesk", "tickets", "busy", http_status=503),
        landing.page("helpdesk", "tickets", '{"tickets": [{"id": 3'),
        landing.page("helpdesk", "tickets", {"tickets": None}),
    ]
    landing.land("api_pages", pages)
    sync = helpdesk.SERVICE.sync(landing, out, "tickets")
    assert sorted_tuples(sync.read("tickets"), "id") == [(1,)]
    assert sorted_tuples(sync.quarantine.read(), "reason", "payload") == [
        ("http_error", "busy"),
        ("invalid_json", '{"tickets": [{"id": 3'),
        ("missing: id", '{"id":null,"updated_at":"2025-03-01"}'),
        ("missing: updated_at", '{"id":2,"updated_at":"soon"}'),
        ("not_object", "7"),
    ]


def test_sync_interrupted_between_writes_resumes_without_duplicates(
    landing, out, monkeypatch
):
    body = {
        "Items": [
            {
                "WebId": "tag",
                "Items": [{"Timestamp": "2025-03-01", "Value": 1}, {"Value": 2}],
            }
        ]
    }
    landing.land_page("historian", "recorded", body)
    original_append = Table.append

    def fail_on_quarantine_write(table, df, label=""):
        if table.path.endswith("_quarantine"):
            raise OSError("stopped")
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_on_quarantine_write)
        SERVICES["historian"].sync(landing, out, "timeseries")
    landing.land_page("historian", "recorded", body, sync_run=2)
    for _ in range(2):
        sync = SERVICES["historian"].sync(landing, out, "timeseries")
    assert sync.read("timeseries").count() == sync.quarantine.read().count() == 2


def test_newly_selected_tables_are_backfilled_without_duplicates(landing, out):
    landing.land_page(
        "historian",
        "recorded",
        {"Items": [{"WebId": "tag", "Items": [{"Timestamp": "2025-03-01"}]}]},
    )
    landing.land_page(
        "historian", "event_frames", {"Items": [{"WebId": "frame"}, {"WebId": ""}]}
    )
    historian = SERVICES["historian"]
    historian.sync(landing, out, "timeseries", "event_frames")
    added_table = replace(historian.table("event_frames"), name="frames_again")
    sync = historian.sync(landing, out, "timeseries", "event_frames", added_table)
    assert [sync.read(name).count() for name in sync.tables] == [1, 1, 1]
    assert sorted_tuples(sync.quarantine.read(), "table_name") == [
        ("event_frames",),
        ("frames_again",),
    ]


def test_run_by_run_creates_one_commit_per_run(landing, out):
    landing.land(
        "api_pages",
        [
            landing.page(
                "helpdesk",
                "tickets",
                {"tickets": [make_ticket(1, 9 - run)]},
                sync_run=run,
            )
            for run in (2, 1)
        ],
    )
    sync = helpdesk.SERVICE.sync(landing, out, "tickets", run_by_run=True)
    assert len(sync.targets["tickets"].commits()) == 2 and sorted_tuples(
        sync.read("tickets"), "day(updated_at)"
    ) == [(8,)]


def test_failed_listing_preserves_existing_rows(spark, landing, out):
    def sync_teams(**options):
        return sorted_tuples(
            chat.SERVICE.sync(landing, out, "teams", **options).read("teams"), "id"
        )

    landing.land_page("chat", "teams", {"value": [{"id": "old"}, {"id": None}]})
    assert sync_teams() == sync_teams() == [("old",)]
    assert Table(spark, f"{out}/_quarantine").read().count() == 1
    landing.land_page("chat", "teams", None, sync_run=2, http_status=500)
    with pytest.raises(EmptyExtract):
        sync_teams()
    landing.land_page("chat", "teams", {"value": [{"id": "new"}]}, sync_run=2)
    with pytest.raises(IncompleteListingError):
        sync_teams(whole_listings_only=True)
    assert sorted_tuples(open_table(spark, f"{out}/teams").read(), "id") == [("old",)]
    assert sync_teams() == [("new",)]


def test_threads_reflect_moved_and_deleted_messages(landing, out):
    def make_message(message_id, thread_id, history_id):
        return {
            "id": message_id,
            "threadId": thread_id,
            "historyId": str(history_id),
            "internalDate": str(history_id),
        }

    landing.land_page(
        "mail",
        "messages",
        [
            make_message("a", "t1", 8),
            make_message("b", "t1", 9),
            make_message("c", "t2", 9),
            make_message("d", "t3", 9),
        ],
    )
    mail.sync_threads(landing, out)
    landing.land_page(
        "mail",
        "history",
        {
            "history": [{"messagesDeleted": [{"message": {"id": "a"}}]}],
            "historyId": "10",
        },
    )
    landing.land_page("mail", "messages", [make_message("c", "t1", 11)])
    assert sorted_tuples(
        mail.sync_threads(landing, out).read(), "thread_id", "message_ids"
    ) == [
        ("t1", ["b", "c"]),
        ("t3", ["d"]),
    ]


def test_orphan_record_is_ingested_once_parent_arrives(landing, out):
    def sync_reviews():
        sync = SERVICES["code"].sync(landing, out, "listed_pulls", "reviews")
        return sorted_tuples(
            sync.read("reviews"), "id", "repository", "pull_number"
        ), sorted_tuples(sync.quarantine.read(), "reason")

    landing.land_page("code", "reviews", [{"id": 5}], parent_path="team/app/7")
    assert sync_reviews() == ([], [("unlisted_parent",)])
    landing.land_page(
        "code", "pulls", [{"number": "7"}, {"number": 7}], parent_path="team/app"
    )
    assert sync_reviews() == ([(5, "team/app", 7)], [("unlisted_parent",)])


def test_open_rejects_excludes_resolved_orphans(landing, out):
    def sync_and_get_open_rejects():
        sync = SERVICES["code"].sync(landing, out, "listed_pulls", "reviews")
        return sorted_tuples(sync.open_rejects(), "parent_path", "reason")

    landing.land_page("code", "reviews", [{"id": 5}], parent_path="team/app/7")
    landing.land_page("code", "reviews", [{"id": 6}], parent_path="team/app/8")
    landing.land_page(
        "code", "reviews", None, parent_path="team/app/9", http_status=500
    )
    unresolved_rejects = [
        ("team/app/8", "unlisted_parent"),
        ("team/app/9", "http_error"),
    ]
    assert sync_and_get_open_rejects() == [
        ("team/app/7", "unlisted_parent"),
        *unresolved_rejects,
    ]
    landing.land_page("code", "pulls", [{"number": 7}], parent_path="team/app")
    assert sync_and_get_open_rejects() == unresolved_rejects


def test_late_metadata_is_joined_to_its_instance(landing, out):
    uid = {"00080018": {"Value": ["1.2.3"]}}
    landing.land_page(
        "imaging",
        "studies",
        [{"0020000d": {"Value": ["1"]}, "00080020": {"Value": ["20250301"]}}],
    )
    landing.land_page("imaging", "instances", [uid], parent_path="1/1.2")
    imaging.SERVICE.sync(landing, out, "instances")
    landing.land_page("imaging", "metadata", [uid])
    instances_df = imaging.SERVICE.sync(landing, out, "instances").read("instances")
    assert sorted_tuples(
        instances_df, "series_instance_uid", "study_date", "metadata IS NOT NULL"
    ) == [("1.2", "20250301", True)]


def test_failed_survey_export_does_not_advance_cursor(spark, landing, out):
    def make_export(survey_id, day):
        response = {
            "responseId": f"{survey_id}{day}",
            "values": {"recordedDate": f"2025-03-0{day}"},
        }
        return landing.file(
            "survey_zip",
            survey_id,
            make_zip(r_json=json.dumps({"responses": [response]})),
        )

    landing.land("export_files", [make_export("a", 1), make_export("b", 1)])
    survey.sync_responses(landing, out)
    landing.land(
        "export_files",
        [
            make_export("a", 2),
            make_export("b", 2),
            landing.file("survey_zip", "b", None, http_status=500),
        ],
    )
    assert survey.sync_responses(landing, out).read("survey_responses").count() == 4
    cursors_df = open_table(spark, f"{out}/survey_cursors").read()
    assert sorted_tuples(cursors_df, "survey_id", "day(recorded_date)") == [
        ("a", 2),
        ("b", 1),
    ]


def test_question_name_collision_keeps_last_value(landing):
    response = {
        "responseId": "r",
        "values": {"store_no": 1, "StoreNo": 2, "Status": None, "status": 0},
    }
    landing.land(
        "export_files",
        [
            landing.file(
                "survey_zip",
                "s",
                make_zip(r_json=json.dumps({"responses": [response]})),
            )
        ],
    )
    assert sorted_tuples(
        survey.answers(landing.read("export_files")), "question", "text_entry"
    ) == [
        ("status", None),
        ("store_no", "2"),
    ]


def test_profile_overrides_one_resource_and_uses_defaults_for_others(landing):
    profile = {
        "Patient": clinical.Projection("shoe_size bigint", {"shoe_size": "feet.size"})
    }
    patient = {"id": "p", "meta": {"lastUpdated": "2025-03-01"}, "feet": {"size": "42"}}
    landing.land_page("clinical", "Patient", {"entry": [{"resource": patient}]})
    patients_df = clinical.SERVICE.read(
        landing.read("api_pages"), clinical.resource_table("Patient", [profile])
    )
    assert (
        sorted_tuples(patients_df, "id", "shoe_size", "extension") == [("p", 42, None)]
        and "gender" not in patients_df.columns
    )
    assert "lot_number" in clinical.resource_table("Device", [profile]).schema.names
    assert "nhs_number" not in clinical.resource_table("Patient", []).schema.names
    assert len(clinical.resource_table("Practitioner").schema) == 5


def test_field_catalogs_determine_schema_and_sync_mode(landing):
    properties = {"amount": "1.005", "won": "", "region": 5, "uncatalogued": "x"}
    landing.land_page(
        "crm",
        "boats",
        {"results": [{"id": 1, "updatedAt": "2025-03-01", "properties": properties}]},
    )
    landing.land_page(
        "hr",
        "Desk",
        {
            "d": [
                {"id": "d", "since": "/Date(0)/", "owner": {"__deferred": {"uri": "x"}}}
            ]
        },
    )
    pages_df = landing.read("api_pages")

    boats_table = crm.object_table(
        "boats",
        [Field("amount", "number"), Field("won", "bool"), Field("region", "picker")],
    )
    assert sorted_tuples(
        crm.SERVICE.read(pages_df, boats_table), "to_json(properties)"
    ) == [('{"amount":1.01,"region":"5"}',)]
    desks_table = hr.entity_table(
        "Desk",
        [Field("since", "Edm.DateTime"), Field("owner"), Field("__metadata")],
        ["id"],
    )
    assert desks_table.mode == "snapshot" and sorted_tuples(
        hr.SERVICE.read(pages_df, desks_table)
    ) == [("1970-01-01T00:00:00Z", None, "d")]
    assert (
        hr.entity_table(
            "Job", [Field("lastModifiedOn"), Field("lastModifiedDate")], ["id"]
        ).cursor
        == "lastModifiedDate"
    )
    modules = (
        ("Leads", [Field("Modified_Time")]),
        ("Tags", []),
        ("Attachments", [Field("Modified_Time")]),
    )
    assert [salesdesk.module_table(*module).mode for module in modules] == [
        "cdc_with_deletes",
        "snapshot",
        "append",
    ]


def test_reads_sheet_with_and_without_header(landing):
    grid = [["Unit price ($)", None, "unit_price"], [1.5], ["a", True, "c", "beyond"]]
    landing.land_page("drive", "values", {"values": grid}, parent_path="sheet")
    grids_df = drive.SERVICE.read(landing.read("api_pages"), "grids")
    sheet_df = drive.sheet_table(drive.sheet_cells(grids_df), "sheet")
    assert sheet_df.columns == ["row_index", "Unit_price", "_col1", "unit_price__2"]
    assert sorted_tuples(sheet_df) == [(2, "1.5", "", ""), (3, "a", "true", "c")]
    assert sorted_tuples(drive.sheet_rows(grids_df, "sheet"))[1:] == [
        (2, ["1.5"]),
        (3, ["a", "true", "c", "beyond"]),
    ]


def test_mailbox_settings_are_merged_into_one_row(landing):
    landing.land_page("mail", "settings", {"enabled": True}, parent_path="box/imap")
    landing.land_page(
        "mail", "settings", {"displayLanguage": "en"}, parent_path="box/language"
    )
    settings_df = mail.SERVICE.read(landing.read("api_pages"), "settings")
    assert sorted_tuples(
        settings_df,
        "emailAddress",
        "imap.enabled",
        "language.displayLanguage",
        "autoForwarding",
    ) == [("box", True, "en", None)]


@pytest.mark.parametrize("name", SERVICES)
def test_every_declared_table_resolves_with_its_keys_and_cursor(landing, name):
    landing.land("api_pages", [])
    for table in SERVICES[name].tables:
        assert len({column.lower() for column in table.schema.names}) == len(
            table.schema
        ), table.name
        assert SERVICES[name].read(landing.read("api_pages"), table).columns


def test_configured_tables_are_validated_then_synced_and_resumed(spark, landing, out):
    fields = [
        {"name": "id", "type": "integer", "required": True},
        {"name": "meta.v", "type": "integer"},
    ]
    base_spec = {
        "source_name": "shop",
        "table_name": "items",
        "primary_keys": ["id"],
        "field_list": fields,
    }
    overrides = [
        {"cursor_field": "meta.v", "dest_catalog": "main", "dest_schema": "shop"},
        {"scd_type": "scd_type_2", "dest_schema": "ignored"},
        {"scd_type": "APPEND_ONLY"},
        {"key_override": ["undeclared"], "dest_table": "never"},
        {"ingestion_type": "cdc", "dest_table": "never"},
    ]
    landing.land(
        "sync_tables",
        [
            base_spec | {"spec_id": spec_id} | override
            for spec_id, override in enumerate(overrides)
        ],
    )
    for run, payloads in enumerate(
        (
            [{"id": 1, "meta": {"v": 9}}, {"id": 2}],
            [{"id": 1, "meta": {"v": "10"}}, {}],
        ),
        1,
    ):
        landing.land(
            "feed_records",
            [landing.record("items", payload, sync_run=run) for payload in payloads],
        )
        destinations = ingest(
            landing.read("sync_tables"),
            "shop",
            landing.read("feed_records"),
            landing.stream("feed_records"),
            out,
        )
    assert [
        (destination.name, destination.problem) for destination in destinations
    ] == [
        ("main.shop.items", None),
        ("items", None),
        ("items__2", None),
        ("never", "undeclared_field"),
        ("never", "no_sequence"),
    ]
    assert sorted_tuples(destinations[0].read(), "id", "meta.v") == [(1, 10)]
    assert sorted_tuples(destinations[1].read(), "id", "valid_from", "valid_to") == [
        (1, 1, 2),
        (1, 2, None),
        (2, 1, 2),
    ]
    expected_summary = [
        (0, "cdc", 1, 2),
        (1, "snapshot", 1, 1),
        (2, "append", 3, 1),
        (3, "snapshot", None, None),
        (4, "cdc", None, None),
    ]
    assert (
        sorted_tuples(summarize(spark, destinations).drop("destination", "problem"))
        == expected_summary
    )
    assert not Table(spark, f"{out}/never").exists()


def test_user_config_overrides_pack_defaults(landing, out):
    overrides = [
        {},
        {"sequence_by": "created_at", "key_override": ["user.login"]},
        {"scd_type": "SCD_TYPE_2"},
        {"scd_type": "APPEND_ONLY"},
        {"sequence_by": "user.age"},
        {"table_name": "wikis"},
        {"source_name": "mail", "table_name": "messages", "key_override": ["threadId"]},
    ]
    base_spec = {"source_name": "code", "table_name": "issues"}
    landing.land(
        "sync_tables",
        [
            base_spec | {"spec_id": spec_id} | override
            for spec_id, override in enumerate(overrides)
        ],
    )
    versions = [
        make_ticket(
            1, day, title=title, created_at=f"2025-02-0{9 - day}", user={"login": "a"}
        )
        for day, title in ((1, "old"), (2, "new"))
    ]
    landing.land_page("code", "issues", [*versions, versions[0]])
    destinations = ingest_services(landing, SERVICES, out)
    titles = [
        [title for (title,) in sorted_tuples(destination.read(), "title")]
        for destination in destinations[:4]
    ]
    assert titles == [["new"], ["old"], ["new", "old"], ["new", "old", "old"]]
    assert [destination.problem for destination in destinations[4:]] == [
        "undeclared_field",
        "unknown_table",
        "tombstones_lack_field",
    ]


# Maps (service, table) to (parent path, page body, {SQL expression: expected value}).
DIRECTORY_PAGES = {
    ("attribution", "apps"): (
        None,
        {"data": [{"id": "a", "attributes": {"name": "App"}}]},
        {"app_name": "App"},
    ),
    ("code", "branches"): (
        "team/app",
        [{"name": "main", "protected": True}],
        {"repository_name": "app"},
    ),
    ("code", "repositories"): (
        "team/app",
        {"id": 1, "license": {"key": "mit"}},
        {"license.key": "mit"},
    ),
    ("helpdesk", "groups"): (
        None,
        {"groups": [make_ticket(1, 1, default=True)]},
        {"`default`": True},
    ),
    ("historian", "eventframe_annotations"): (
        "f",
        {"Items": [{"Id": "n", "Message": "ok"}]},
        {"text": "ok"},
    ),
    ("historian", "units_of_measure"): (
        None,
        {"Items": [{"WebId": "u", "Symbol": "kg"}]},
        {"abbreviation": "kg"},
    ),
    ("mail", "filters"): (
        "box",
        {"filter": [{"id": "f", "criteria": {"from": "x"}}]},
        {"criteria.from": "x"},
    ),
    ("poll", "users"): (
        None,
        {"id": 1, "scopes": {}, "email": {}},
        {"id": "1", "scopes": None, "email": None},
    ),
    ("retail_ads", "sponsored_brands_ads"): (
        "7",
        {"ads": [{"adId": "1", "modifiedTime": 5}]},
        {"profileId": 7},
    ),
    ("salesdesk", "Roles"): (
        None,
        {"roles": [{"id": 2, "reporting_to": {"id": 1}}]},
        {"reporting_to.id": "1"},
    ),
    ("social_ads", "ad_accounts"): (
        None,
        {"elements": [{"id": 1, "localizedName": "Shop"}]},
        {"name": "Shop"},
    ),
    ("survey", "mailing_lists"): (
        None,
        {"result": {"elements": [{"mailingListId": "m", "creationDate": 60_000}]}},
        {"creation_date": "1970-01-01T00:01:00Z"},
    ),
}


@pytest.mark.parametrize(("name", "table"), DIRECTORY_PAGES)
def test_parses_directory_pages(landing, name, table):
    service, (parent_path, body, expected) = (
        SERVICES[name],
        DIRECTORY_PAGES[name, table],
    )
    landing.land_page(
        name, service.table(table).endpoint, body, parent_path=parent_path
    )
    assert sorted_tuples(service.read(landing.read("api_pages"), table), *expected) == [
        tuple(expected.values())
    ]


def test_destination_folder_names_are_unique_and_prevent_path_traversal():
    names = [
        to_folder_name(name)
        for name in ("..", "../x", "a/b", "a-b", "", "main.shop.orders")
    ]
    assert len(set(names)) == len(names) and not any(
        "/" in name or name.startswith(".") for name in names
    )
