"""Run paginated API requests on the executors using a caller-supplied fetch function.

Each request is a row, so ordinary DataFrame operations can build requests from time ranges, parent table
rows or stored change tokens. The number of partitions limits the number of concurrent calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.functions.sql import literal
from sluiceway.operators.conform import as_schema
from sluiceway.sources.landing import Landing
from sluiceway.storage import Storage

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"

_PAGE_RESULT_SCHEMA = """page_no bigint, page_token string, page_id bigint, next_token string, body string, outcome string,
    resume_token string, error string"""
_FLUSH_ROWS = 4096
_FLUSH_CHARACTERS = 32 * 2**20


class Page(NamedTuple):
    """A fetched page. ``next_token`` is None on the last page."""

    body: str | None = None
    next_token: str | None = None
    page_id: int | None = None


Fetch = Callable[[dict[str, Any], str | None], Page]
"""Returns the page for a request row and page token, or raises. Responsible for authentication and retries."""


def make_offset_fetch(
    fetch: Callable[[dict[str, Any], int], str | None], first: int = 1, step: int = 1
) -> Fetch:
    """Adapt page-number or, with ``step``, offset pagination to tokens. ``fetch`` must return None past the end."""

    def fetch_by_token(request: dict[str, Any], token: str | None) -> Page:
        offset = first if token is None else int(token)
        body = fetch(request, offset)
        return Page(body, None if body is None else str(offset + step))

    return fetch_by_token


def paginate_requests(
    requests_df: DataFrame,
    fetch: Fetch,
    start_token: str | None = None,
    failure: type[Exception] = Exception,
) -> DataFrame:
    """Paginate each request until it completes, fails or repeats a token. A failed request does not stop others.

    The result keeps the request columns and has one row per fetched page plus one outcome row per request; see
    :func:`get_fetched_pages` and :func:`get_request_outcomes`. API responses are not reproducible, so write the
    result to storage before using it more than once.

    :param start_token: column holding the token to resume from; by default requests start without a token.
    :param failure: exception type ``fetch`` raises for a failed request. Others fail the task, which Spark retries.
    """
    schema = StructType([*requests_df.schema, *as_schema(_PAGE_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def paginate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for request in (row for batch in batches for row in batch.to_pylist()):
            for result in _follow(
                request, request[start_token] if start_token else None, fetch, failure
            ):
                buffered_rows.append(request | result)
                buffered_chars += len(result.get("body") or "")
                if (
                    len(buffered_rows) >= _FLUSH_ROWS
                    or buffered_chars >= _FLUSH_CHARACTERS
                ):
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return requests_df.mapInArrow(paginate_partition, schema)


def get_fetched_pages(results_df: DataFrame) -> DataFrame:
    """Return the page rows from :func:`paginate_requests`. ``page_no`` starts at 1 for each request."""
    return results_df.where("outcome IS NULL").drop("outcome", "resume_token", "error")


def get_request_outcomes(results_df: DataFrame) -> DataFrame:
    """Return each request's outcome from :func:`paginate_requests`, with any token that failed or repeated."""
    outcomes_df = results_df.where("outcome IS NOT NULL").drop(
        "page_token", "next_token", "body"
    )
    return outcomes_df.withColumnsRenamed(
        {"page_no": "page_count", "page_id": "last_page_id"}
    )


def land_pages(
    results_df: DataFrame, landing: Landing, source_name: str, sync_run: int
) -> None:
    """Append fetched pages to the ``api_pages`` landing table, which the table packs read.

    Requests must have ``request_id``, ``endpoint`` and ``parent_path`` columns. A failed fetch is written as a page
    with a null HTTP status, so that cursor and listing logic can detect the incomplete read.
    """
    path = landing.path("api_pages")
    has_pages = Storage(landing.spark, path).exists(path)
    (last_id,) = (
        landing.read("api_pages").selectExpr("max(page_id)").first()
        if has_pages
        else (None,)
    )
    to_api_pages(results_df, source_name, sync_run, (last_id or 0) + 1).write.mode(
        "append"
    ).parquet(path)


def to_api_pages(
    results_df: DataFrame, source_name: str, sync_run: int, first_id: int
) -> DataFrame:
    """Convert pagination results to the ``api_pages`` schema, assigning page IDs from ``first_id`` upward."""
    return results_df.where(f"body IS NOT NULL OR outcome = '{BROKEN}'").selectExpr(
        f"{literal(first_id)} + monotonically_increasing_id() AS page_id",
        "bigint(request_id) AS request_id",
        f"{literal(source_name)} AS source_name",
        "endpoint",
        "string(parent_path) AS parent_path",
        f"{literal(sync_run)} AS sync_run",
        "coalesce(page_token, resume_token) AS page_token",
        "next_token",
        "current_timestamp() AS fetched_at",
        "CASE WHEN outcome IS NULL THEN 200 END AS http_status",
        "coalesce(body, error) AS body",
    )


def _follow(
    request: dict[str, Any], token: str | None, fetch: Fetch, failure: type[Exception]
) -> Iterator[dict[str, Any]]:
    seen = set()
    page = Page()
    outcome = None
    error = None
    while outcome is None:
        try:
            page = fetch(request, token)
        except failure as exc:
            outcome, error = BROKEN, repr(exc)
        else:
            seen.add(token)
            yield {"page_no": len(seen), "page_token": token, **page._asdict()}
            token = page.next_token
            outcome = COMPLETE if token is None else LOOP if token in seen else None
    yield {
        "page_no": len(seen),
        "page_id": page.page_id,
        "outcome": outcome,
        "resume_token": token,
        "error": error,
    }
