"""Main text extraction from web pages, using per-host voting to locate the content.

Scoring a page in isolation is unreliable: a long comment or legal notice may outscore a short article. Since pages on
the same host share templates, each page votes for the generalised tag-and-class path of its best container. Spark
counts the votes per host, and a second pass extracts each page's text from its host's top-ranked paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from sluiceway.functions.sql import quote
from sluiceway.llm.corpus import prepare, text_or_empty
from sluiceway.llm.markup import Page
from sluiceway.llm.scratch import checkpoint_table
from sluiceway.operators.relations import broadcast_if_small


def top_paths_by_host(
    pages: DataFrame, min_votes: int = 2, max_paths: int = 8
) -> DataFrame:
    """Return the top ``paths`` with at least ``min_votes`` votes for each ``host``, by descending vote count.

    Ties are broken by path. Votes are aggregated map-side, so a hot host shuffles only a few rows per task.
    """
    prepare(pages.sparkSession)

    def emit_votes(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            paths = [
                (best_container := _parse_page(html).best()) and best_container.path
                for html in batch["html"]
            ]
            yield pa.record_batch(
                {"host": batch["host"], "path": pa.array(paths, pa.string())}
            )

    votes = (
        pages.select(_host_column(), _html_column())
        .filter("host != ''")
        .mapInArrow(emit_votes, "host string, path string")
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    return (
        votes.filter("path IS NOT NULL")
        .groupBy("host", "path")
        .count()
        .filter(col("count") >= min_votes)
        .withColumn("rank", rank)
        .filter(col("rank") <= max_paths)
        .groupBy("host")
        .agg(sort_array(collect_list(struct("rank", "path")))["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, max_paths: int = 8
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and the ``path`` where it was found.

    Text comes from the host's highest-ranked path that is present in the page. If none is present, or the ``url`` is
    null or has no host, extraction falls back to the page's best container. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts and reader comments are removed. Character references are decoded, whitespace within
    a block is collapsed to a single space, and blocks are joined with newlines. A ``<br>`` also ends a block.

    Null, empty or boilerplate-only HTML produces an empty string. All rows are kept and vote, including duplicates.
    Other columns pass through unless named ``text`` or ``path``. Empty input produces empty output.
    """
    top_paths = broadcast_if_small(
        checkpoint_table(top_paths_by_host(pages, min_votes, max_paths), "host-paths")
    )

    @arrow_udf("text string, path string")
    def extract_text(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        results = [
            _read(_parse_page(html), host_paths or [])
            for html, host_paths in zip(htmls, paths.to_pylist())
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    passthrough_cols = [
        f"row.{quote(name)}"
        for name in pages.columns
        if name.lower() not in ("text", "path")
    ]
    joined = pages.select(_host_column(), struct("*").alias("row")).join(
        top_paths, "host", "left"
    )
    return joined.select(
        "row", extract_text(_html_column("row.html"), "paths").alias("found")
    ).select(*passthrough_cols, "found.*")


def _host_column() -> Column:
    host = regexp_extract(
        text_or_empty("url"),
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)",
        1,
    )
    return lower(host).alias("host")


def _html_column(column: str = "html") -> Column:
    return text_or_empty(column).cast("binary").alias("html")


def _parse_page(html: pa.Scalar) -> Page:
    return Page.parse(html.as_py().decode("utf-8-sig", "replace"))


def _read(page: Page, paths: list[str]) -> tuple[str, str | None]:
    best_container = page.best()
    for path in [*paths, best_container.path] if best_container else paths:
        if containers := page.at(path):
            return page.text_of(containers), path
    return "", None
