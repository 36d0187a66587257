"""Expected job results from reference SQL or brute-force models, and helpers for comparing rows."""

import importlib
import json
import math
import pkgutil
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb

from sluiceway.jobs.support import load_reference_sql
from tests import models
from tests.models.landed import Landed

# JSON string columns whose formatting is ignored in comparisons.
_JSON_COLUMNS = {
    "raw_json",
    "extension",
    "event_detail",
    "tag_json",
    "questions",
    "blocks",
}


def expected_rows(job_name, folder):
    """Return the job's expected rows as dictionaries."""
    for module in pkgutil.iter_modules(models.__path__):
        model = getattr(
            importlib.import_module(f"{models.__name__}.{module.name}"), job_name, None
        )
        if model:
            return list(model(_load_landed(str(folder))))
    return query(load_reference_sql(job_name), folder)


def query(sql, folder):
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normal_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert _close(
            found, wanted
        ), f"of {len(actual)} and {len(expected)} rows:\n   found {found}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


@cache
def _load_landed(folder):
    return Landed(folder)


def _normal_row(row):
    def normalize_value(name, value):
        if name in _JSON_COLUMNS and isinstance(value, str):
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return (
            value.astimezone(timezone.utc).isoformat()
            if isinstance(value, datetime)
            else value
        )

    return {name: normalize_value(name, row[name]) for name in sorted(row)}


def _sort_key(row):
    non_float_values = [
        repr(sorted(value.items()) if isinstance(value, dict) else value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _close(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    return type(found) is type(wanted) and found == wanted
