import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sluiceway.functions import text
from sluiceway.functions.json import Json, parse
from sluiceway.functions.sql import literal
from sluiceway.operators.conform import MappingRules, cast_variant, conform
from tests.models import values
from tests.support import frame, get_executed_plan, sorted_tuples

BAD = object()


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


# (JSON input, expected value) pairs for each SQL type.
CASES = {
    "string": [
        ('" a "', " a "),
        ("12", "12"),
        ("true", "true"),
        ('{"k": [1, "é"]}', '{"k":[1,"é"]}'),
        ("null", None),
    ],
    "bigint": [
        ('"123"', 123),
        ('"3.7"', 3),
        ("-3.9", -3),
        ('" +12 "', 12),
        ('"1.25e2"', 125),
        ("9223372036854775807", 2**63 - 1),
        ('"-9223372036854775808.9"', -(2**63)),
        ('"0.99999999999999999999999999"', 0),
        ("9223372036854775808", BAD),
        ('"1e3.5"', BAD),
        ('"12\\n"', BAD),
        ('""', BAD),
        ('"1,5"', BAD),
        ("true", BAD),
        ("[1]", BAD),
    ],
    "int": [("2147483647", 2**31 - 1), ("2147483648", BAD)],
    "double": [
        ('"2.5e-3"', 0.0025),
        ("7", 7.0),
        ('"1e400"', BAD),
        ("1e400", BAD),
        ('"NaN"', BAD),
        ('"1d"', BAD),
    ],
    "decimal(6, 2)": [
        ("1.005", Decimal("1.01")),
        ('"-1.005"', Decimal("-1.01")),
        ('"1e2"', Decimal("100.00")),
        ("9999.995", BAD),
        ('"n/a"', BAD),
    ],
    "boolean": [
        ('"No"', False),
        ('""', False),
        ('" no"', True),
        ('"0.0"', True),
        ("0.0", False),
        ("42", True),
        ("false", False),
        ("{}", BAD),
    ],
    "date": [
        ('"2024-1-15"', date(2024, 1, 15)),
        ('"01/15/2024"', date(2024, 1, 15)),
        ('"15-01-2024"', date(2024, 1, 15)),
        ('"2024/01/15"', date(2024, 1, 15)),
        ('"2024-01-15T23:30:00-08:00"', date(2024, 1, 15)),
        ('"2024-01-15T25:00:00"', BAD),
        ('"2025-02-30"', BAD),
        ("20240115", BAD),
    ],
    "timestamp": [
        ('"2024-01-15T10:30:00+05:30"', utc(2024, 1, 15, 5)),
        ('"2024-01-15 10:30:00.25"', utc(2024, 1, 15, 10, 30, 0, 250000)),
        ('"2024-01-15T10:30Z"', utc(2024, 1, 15, 10, 30)),
        ('"2024-01-15T10:30:00-0100"', utc(2024, 1, 15, 11, 30)),
        ('"2024-01-15"', utc(2024, 1, 15)),
        ('"2024/1/5 10:30:00"', utc(2024, 1, 5, 10, 30)),
        ("1705315800.5", utc(2024, 1, 15, 10, 50, 0, 500000)),
        ('"1705315800"', BAD),
        ("1705315800000", BAD),
        ('"2024"', BAD),
        ('"2025-02-30T00:00:00Z"', BAD),
        ("true", BAD),
    ],
    "binary": [
        ('"SGVsbG8="', b"Hello"),
        ('"48656c6c6f"', b"Hello"),
        ('"plain é!"', "plain é!".encode()),
        ("[0, 255]", b"\x00\xff"),
        ("[]", b""),
        ("[256]", BAD),
        ('["1"]', BAD),
        ("5", BAD),
    ],
    "array<bigint>": [
        ('[1, "2", null]', [1, 2, None]),
        ("3", [3]),
        ("[]", []),
        ('[1, "x"]', BAD),
    ],
    "array<string>": [('["a", 1, null]', ["a", "1", None]), ('"[1]"', ["[1]"])],
    "map<string, double>": [
        ('{"a": "1", "A": null}', {"a": 1.0, "A": None}),
        ("{}", {}),
        ('{"a": ""}', BAD),
        ("[1]", BAD),
    ],
    "map<bigint, string>": [('{"1": 2}', {1: "2"}), ('{"one": 2}', BAD)],
    "struct<n bigint NOT NULL, tags array<struct<on boolean>>>": [
        (
            '{"n": "1", "tags": {"on": "y"}, "other": 1}',
            {"n": 1, "tags": [{"on": True}]},
        ),
        ('{"n": 1, "tags": [{}]}', BAD),
        ('{"N": 1}', BAD),
        ("{}", BAD),
        ('"{\\"n\\": 1}"', BAD),
    ],
}


def make_payload_df(spark, documents):
    return frame(spark, "n int, payload string", list(enumerate(documents)))


@pytest.mark.parametrize("sql_type", CASES)
def test_converts_json_values_to_sql_types(spark, sql_type):
    df = make_payload_df(
        spark, [f'{{"v": {raw_json}}}' for raw_json, _ in CASES[sql_type]]
    )
    expected = [
        (n, None, ["v"]) if result is BAD else (n, result, [])
        for n, (_, result) in enumerate(CASES[sql_type])
    ]
    assert (
        sorted_tuples(conform(df, "payload", f"v {sql_type}", keep=["n"])) == expected
    )


numeric_text = st.from_regex(
    r" ?[+-]?[0-9]{0,20}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
)
scalars = st.one_of(
    numeric_text,
    st.integers(-(2**64), 2**64),
    st.floats(-1e9, 1e9),
    st.booleans(),
    st.text(max_size=3),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(scalars, min_size=60, max_size=60))
def test_scalar_conversions_match_python_reference(spark, inputs):
    df = make_payload_df(
        spark, [json.dumps(dict.fromkeys("idmb", value)) for value in inputs]
    )
    typed_df = conform(
        df, "payload", "i bigint, d double, m decimal(18, 2), b boolean", keep=["n"]
    )
    converters = (values.integer, values.double, values.money, values.boolean)
    expected = [
        (n, *(convert(value) for convert in converters))
        for n, value in enumerate(inputs)
    ]
    assert sorted_tuples(typed_df.drop("_bad_fields")) == expected


def test_drops_malformed_and_non_object_payloads(spark):
    # These payloads are intentionally invalid.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
        "[{}]",
        "null",
        "",
        None,
    ]
    assert sorted_tuples(
        conform(
            make_payload_df(spark, [*invalid, ' {"a": 1, "a": 2} ']), "payload", "a int"
        )
    ) == [(2, [])]


def test_strict_mode_fails_fast(spark):
    assert sorted_tuples(
        conform(
            make_payload_df(spark, ['{"a": "1"}']), "payload", "a int", on_error="fail"
        )
    ) == [(1,)]
    for payload, expected_error in (
        ('{"a": "x"}', "cannot convert a"),
        ("[]", "no JSON object"),
    ):
        with pytest.raises(SparkRuntimeException, match=expected_error):
            conform(
                make_payload_df(spark, [payload]), "payload", "a int", on_error="fail"
            ).collect()


def test_validates_custom_converters(spark):
    def parse_percent(value):
        return regexp_extract(cast_variant(value, "string"), r"^(\d+)%$", 1).try_cast(
            "int"
        )

    df = make_payload_df(
        spark, ['{"share": "15%"}', '{"share": "most"}', '{"share": null}']
    )
    typed_df = conform(
        df, "payload", "share int", keep=["n"], converters={"share": parse_percent}
    )
    assert sorted_tuples(typed_df) == [(0, 15, []), (1, None, ["share"]), (2, None, [])]
    with pytest.raises(ValueError, match="schema lacks"):
        conform(df, "payload", "share int", converters={"other": parse_percent})


def test_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="supply a converter"):
        conform(make_payload_df(spark, ["{}"]), "payload", "wait interval day")


def test_array_with_non_nullable_elements_rejects_scalar(spark):
    schema = StructType([StructField("v", ArrayType(LongType(), containsNull=False))])
    assert sorted_tuples(
        conform(make_payload_df(spark, ['{"v": 1}']), "payload", schema)
    ) == [(None, ["v"])]


def test_supports_special_characters_in_keys(spark):
    keys = ["a.b", "$os", 'say "hi"?', "it's", "back`tick", "${x}", "木"]
    schema = StructType([StructField(key, LongType()) for key in keys])
    df = make_payload_df(
        spark, [json.dumps({key: str(index) for index, key in enumerate(keys)})]
    )
    assert sorted_tuples(conform(df, "payload", schema)) == [(*range(len(keys)), [])]


def test_mapping_rules_rename_flatten_and_normalize_empty_values(spark):
    rules = MappingRules(
        {"city": "Address.City", "shout": "NAME"},
        naming=str.capitalize,
        empty_text_is_null=True,
        empty_object_is_null=True,
        missing_list_is_empty=True,
    )
    df = make_payload_df(
        spark,
        [
            '{"Name": "a", "NAME": "A", "Address": {"City": "b"}, "Open": "", "Note": {}}'
        ],
    )
    schema = "name string, shout string, city string, open boolean, note string, tags array<string>"
    assert sorted_tuples(conform(df, "payload", schema, rules=rules)) == [
        ("a", "A", "b", None, None, [], [])
    ]


def test_parses_payload_once_without_python_udfs(spark, data_root):
    feed_df = spark.read.parquet(f"{data_root}/sf0.001/feed_records.parquet")
    plan = get_executed_plan(
        conform(feed_df, "payload", "amount double, updated_at timestamp").filter(
            "amount > 1"
        )
    )
    assert plan.count("parseJson") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("convert", "written", "expected"),
    [
        (text.snake_case, "BrandBaseURL", "brand_base_url"),
        (text.snake_case, "CRMAccountID", "crm_account_id"),
        (text.snake_case, "Home_Town", "home__town"),
        (text.odata_date_to_iso, "/Date(1740816000999+0100)/", "2025-03-01T08:00:00Z"),
        (text.odata_date_to_iso, "/Date(-1)/", "1969-12-31T23:59:59Z"),
        (text.odata_date_to_iso, "/Date(none)/", "/Date(none)/"),
        (text.iso_to_epoch_seconds, "1970-01-01T00:01:00Z", 60),
        (text.iso_to_epoch_seconds, "soon", 0),
        (text.strip, "\t a b \n", "a b"),
    ],
)
def test_text_helpers(spark, convert, written, expected):
    assert spark.sql(f"SELECT {convert(literal(written))}").first()[0] == expected


def test_rename_json_keys_preserves_values_and_keeps_last_duplicate(spark):
    document = r'{"store_no": 1, "StoreNo" : {"innerKey": "keepThis\": \"AsIs"}, "\u00c9tatCivil": [{"aB": 1}]}'
    renamed = Json(
        parse(text.rename_json_keys(literal(document), text.snake_case))
    ).json()
    expected = {
        "store_no": {"inner_key": 'keepThis": "AsIs'},
        "état_civil": [{"a_b": 1}],
    }
    assert json.loads(spark.sql(f"SELECT {renamed}").first()[0]) == expected


def test_descendants_traverses_deeply_nested_objects(spark):
    document = '{"a":' * 60 + '[{"unseen": 1}]' + "}" * 60
    paths = spark.sql(
        f"SELECT {Json(parse(literal(document))).descendants()}.path"
    ).first()[0]
    assert paths == [".".join("a" * depth) for depth in range(1, 61)]
