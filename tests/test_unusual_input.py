"""Tests for valid input that is larger, more deeply nested or more ambiguous than the samples. All data is synthetic."""

import io
import json
import zipfile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluiceway.cli import discover_jobs
from sluiceway.packs import web_report
from sluiceway.sources.exports import read_jsonl_folder, zip_records
from sluiceway.sources.large_json import iter_array_elements, parse_deep
from sluiceway.sources.pages import Envelope, page_records
from tests.support import at, sorted_tuples

JOBS = discover_jobs()
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=8,
)


class ShortReadStream(io.StringIO):
    def read(self, size=-1):
        return super().read(3)


def make_zip(text):
    with zipfile.ZipFile(
        buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("export.json", text)
    return buffer.getvalue()


@given(VALUES, st.lists(VALUES), st.sampled_from([None, 1]))
def test_streams_json_array_across_short_reads(sibling_value, elements, indent):
    document = json.dumps(
        {"before": sibling_value, "wanted": elements, "after": sibling_value},
        indent=indent,
    )
    assert [
        json.loads(text)
        for text in iter_array_elements(ShortReadStream(document), "wanted")
        if text
    ] == elements
    for malformed_json in (document[:-1], document + "x"):
        with pytest.raises(ValueError):
            list(iter_array_elements(ShortReadStream(malformed_json), "wanted"))


def test_reads_all_records_from_200_mb_archive_member(landing):
    large_json = json.dumps(
        {"responses": [{"n": n, "text": "x" * 10_000} for n in range(20_000)]}
    )
    members = [
        large_json,
        '{"responses": [{"n": -1}], "responses": [{"n": -2}]}',
        '{"responses": [{"n": -3}, ',
    ]
    landing.land(
        "export_files",
        [landing.file("zip", "survey", make_zip(member)) for member in members],
    )
    actual = sorted_tuples(
        zip_records(landing.read("export_files"), "responses"),
        "_record:n::int",
        "_problem",
    )
    assert actual == [
        (None, "invalid_json"),
        (-2, None),
        *((n, None) for n in range(20_000)),
    ]


def test_large_jsonl_file_is_split_across_partitions_preserving_order(spark, tmp_path):
    (tmp_path / "my app").mkdir()
    lines = (json.dumps({"n": n, "text": "x" * 1000}) for n in range(20_000))
    (tmp_path / "my app/events.jsonl").write_text("\n\n".join(lines))
    records_df = read_jsonl_folder(spark, str(tmp_path), "events")
    actual = sorted_tuples(
        records_df, "_record:n::int", "_position", "_scope", "spark_partition_id()"
    )
    numbers, positions, scopes, partition_ids = map(list, zip(*actual))
    assert (numbers, positions, set(scopes)) == (
        list(range(20_000)),
        sorted(positions),
        {"my app"},
    )
    assert len(set(partition_ids)) > 1


def test_flattens_all_nodes_of_600_level_hierarchy(spark, landing):
    nested_json = (
        "".join(f'{{"WebId": "n{level}", "Elements": [' for level in range(600))
        + "]}" * 600
    )
    landing.land_page(
        "historian", "elements", f'{{"Items": [{{"WebId": "root"}}, {nested_json}]}}'
    )
    actual = sorted_tuples(
        JOBS["historian_hierarchy_sync"](spark, landing.folder), "depth", "parent_webid"
    )
    assert actual == [
        (0, ""),
        (0, ""),
        *((level, f"n{level - 1}") for level in range(1, 600)),
    ]
    assert len(parse_deep("[" * 50_000 + "]" * 50_000)) == 1


def test_parser_limit_is_not_reported_as_invalid_json(landing):
    for body in ("[" * 1500 + '"]\\""' + "]" * 1500, "[" * 1500, "[1,]", ""):
        landing.land_page("any", "any", body)
    errors = sorted_tuples(
        page_records(landing.read("api_pages"), Envelope()), "_landing_id", "_problem"
    )
    assert [error for _, error in errors] == ["parser_limit", *["invalid_json"] * 3]


def test_distribution_ids_are_extracted_before_key_normalization(spark, landing):
    records = [
        {"id": distribution_id, "ID": "X", "modifiedDate": "2025-03-01"}
        for distribution_id in "AB"
    ]
    records.append({"Id": "C", "ModifiedDate": "2025-03-01"})
    landing.land_page("survey", "distributions", {"result": {"elements": records}})
    id_fields_df = JOBS["survey_distributions_sync"](spark, landing.folder).filter(
        "field_path = 'id'"
    )
    assert sorted_tuples(id_fields_df, "id", "field_value") == [("A", "X"), ("B", "X")]


def test_metric_header_types_apply_only_to_their_own_page(spark, landing):
    metric_values = [{"value": "12.5"}, {"value": "3.7"}]
    for property_id, metric_type in (("a", "TYPE_CURRENCY"), ("b", "TYPE_INTEGER")):
        body = {
            "dimensionHeaders": [{"name": "date"}],
            "metricHeaders": [
                {"name": "totalRevenue", "type": metric_type},
                {"name": "sessions"},
            ],
            "rows": [
                {
                    "dimensionValues": [{"value": "20250301"}],
                    "metricValues": metric_values,
                }
            ],
        }
        landing.land_page("web_report", "report", body, parent_path=property_id)
    assert (
        sorted_tuples(
            JOBS["web_report_sync"](spark, landing.folder), "total_revenue", "sessions"
        )
        == [(12.5, None)] * 2
    )
    untyped_table = web_report.report_table("report", ["date"], {"totalRevenue": None})
    report_df = web_report.SERVICE.read(landing.read("api_pages"), untyped_table)
    assert sorted_tuples(report_df, "property_id", "totalRevenue") == [
        ("a", 12.5),
        ("b", None),
    ]


def test_cells_custom_properties_and_map_entries_preserve_json_representation(
    spark, landing
):
    values = {"n": 1.0, "o": {"b": [2.0], "a": "é"}}
    expected = ["1.0", '{"b":[2.0],"a":"é"}']
    profile = {
        "$distinct_id": "p",
        "$properties": {"$last_seen": "2025-03-01", **values},
    }
    landing.land_page("product", "engage", {"results": [profile]})
    landing.land_page(
        "drive",
        "values",
        {"values": [list(values), list(values.values())]},
        parent_path="sheet",
    )
    landing.land_page(
        "historian",
        "table_rows",
        {"Items": [{"Index": 1, "Columns": values}]},
        parent_path="table",
    )
    assert sorted_tuples(
        JOBS["product_profiles_sync"](spark, landing.folder),
        "map_values(custom_properties)",
    ) == [(expected,)]
    for job_name, column in (
        ("sheet_values_sync", "cell"),
        ("historian_maps_to_rows", "entry_value"),
    ):
        assert [
            text
            for (text,) in sorted_tuples(JOBS[job_name](spark, landing.folder), column)
        ] == expected


def test_detects_spikes_in_short_series_and_sustained_anomalies(spark, landing):
    def make_series(tag, minutes, anomaly_minutes, magnitude):
        values = (
            10 + minute * 7 % 11 / 50 + magnitude * (minute in anomaly_minutes)
            for minute in range(minutes)
        )
        base_reading = {"tag_webid": tag, "good": True, "ingested_at": at()}
        return [
            base_reading | {"ts": at(minutes=minute), "value": value}
            for minute, value in enumerate(values)
        ]

    series_specs = [
        ("long", 600, range(300, 360), 1000),
        ("short", 19, [9], 1e6),
        ("tiny", 7, [3], 1e6),
        ("lone", 1, [], 0),
    ]
    landing.land(
        "sensor_readings",
        [reading for spec in series_specs for reading in make_series(*spec)],
    )
    anomaly_counts_df = (
        JOBS["sensor_anomaly_detection"](spark, landing.folder)
        .groupBy("tag_webid")
        .count()
    )
    assert sorted_tuples(anomaly_counts_df) == [("long", 60), ("short", 1), ("tiny", 1)]
