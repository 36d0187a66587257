"""Opaque delta tokens, one per parent, that advance only after every page of a request has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.relations import KeySet
from sluiceway.operators.reshape import aggregate
from sluiceway.sources.pages import IS_GOOD_PAGE, parse_pages
from sluiceway.streaming.runner import drain
from sluiceway.tables import KeyedTable, Table


class DeltaTokenTable:
    """Tracks the delta link from which the next read of each ``channel_path`` starts.

    A request is complete once every page token has a successful page, possibly from a retry in a later batch.
    Links are opaque, so the one on the last landed page of a complete request is used.
    """

    def __init__(self, spark: SparkSession, root: str, link: str):
        """``link`` is a SQL expression that extracts the delta link from a page's parsed ``_body``."""
        self.root = root
        self.link = link
        self.attempts = Table(spark, f"{root}/attempts")
        self.tokens = KeyedTable(spark, f"{root}/tokens", ["channel_path"])

    def follow(self, pages: DataFrame) -> None:
        """Process the available pages from one endpoint's stream. Call again to resume."""
        attempts = parse_pages(pages).selectExpr(
            "parent_path AS channel_path",
            "request_id",
            "page_token",
            "page_id",
            f"{IS_GOOD_PAGE} AS is_good",
            f"{self.link} AS link",
        )
        drain(attempts, self._apply, f"{self.root}/_checkpoint")

    def read(self) -> DataFrame:
        return self.tokens.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self.attempts.append(batch_df, label)
        attempts = self.attempts.read()
        if not self.tokens.exists():
            self.tokens.append(_get_latest_tokens(attempts), label)
            return
        channel_keys = KeySet.of(
            KeySet.of(self.attempts.written_by(label), ["request_id"]).pick(attempts),
            ["channel_path"],
        )
        request_keys = KeySet.of(channel_keys.pick(attempts), ["request_id"])
        self.tokens.append(
            channel_keys.pick(_get_latest_tokens(request_keys.pick(attempts))), label
        )


def _get_latest_tokens(attempts: DataFrame) -> DataFrame:
    pages = aggregate(
        attempts, ["request_id", "page_token"], {"landed": "bool_or(is_good)"}
    )
    requests = aggregate(pages, ["request_id"], {"is_whole": "bool_and(landed)"})
    latest_link_agg = {
        "newest": "max(struct(page_id, link)) FILTER (WHERE link IS NOT NULL)"
    }
    links = aggregate(
        attempts.filter("channel_path IS NOT NULL"),
        ["channel_path", "request_id"],
        latest_link_agg,
    )
    aggregations = {
        "newest": "max(newest) FILTER (WHERE is_whole)",
        "whole_reads": "count_if(is_whole)",
        "broken_reads": "count_if(NOT is_whole)",
    }
    return aggregate(
        links.join(requests, "request_id"), ["channel_path"], aggregations
    ).selectExpr(
        "channel_path",
        "newest.link AS delta_link",
        "newest.page_id AS link_page_id",
        "IF(newest IS NULL, 'full', 'delta') AS next_read",
        "whole_reads",
        "broken_reads",
    )
