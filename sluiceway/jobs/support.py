"""Shared constants and helpers for jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame

from sluiceway.operators.reshape import union_with_source
from sluiceway.plans.sync import Sync

# Streaming jobs split each batch of landed files into this many sub-batches by arrival time.
STEPS = 3


def utc(iso_time: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_time)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Default processing period for jobs.
PERIOD_START = utc("2025-03-01")
PERIOD_END = utc("2025-04-01")


def union_synced_tables(
    sync: Sync, tables: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of several synced tables, labeling each row with its ``endpoint``."""
    return union_with_source(
        {label: sync.read(name).selectExpr(*columns) for label, name in tables.items()},
        "endpoint",
    )


def load_reference_sql(job_name: str) -> str:
    """Load the DuckDB query that tests use to compute a job's expected result from the landed tables.

    In the files under ``sql/``, ``@name`` expands to the common table expressions in ``sql/shared/name.sql``.
    """
    sql = (
        resources.files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"@(\w+)", lambda match: load_reference_sql(f"shared/{match[1]}").rstrip(), sql
    )
