"""Document fingerprinting with the winnowing algorithm, implemented entirely in SQL expressions.

Each k-gram of words gets a Karp-Rabin hash, and the minimum of every ``window`` consecutive hashes is selected, taking
the rightmost on a tie (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Two texts that share ``window + k - 1``
consecutive words are guaranteed to share a fingerprint, whose positions locate the match. Overlaps shorter than ``k``
words are not detected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    expr,
    lit,
    size,
    try_divide,
)

from sluiceway.functions.sql import let, quote
from sluiceway.llm.skew import aggregate_for_skew_join

# The largest prime below 2 ** 44, and a prime base small enough that a hash step cannot overflow 63 bits.
MODULUS = 17_592_186_044_399
BASE = 262_147

_FINGERPRINTS_TYPE = "array<struct<hash: long, position: int>>"


@dataclass(frozen=True)
class Winnowing:
    """Selects about ``2 / (window + 1)`` of a text's word k-grams, ignoring case and whitespace differences."""

    k: int = 3
    window: int = 6

    def __post_init__(self):
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be positive")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in words, that is guaranteed to be detected."""
        return self.window + self.k - 1

    def marks(self, column: str) -> Column:
        """Return the fingerprints of the full text in ``column``, each a ``hash`` and a zero-based word ``position``.

        A text of fewer than ``k`` words counts as one k-gram, and fewer than ``window`` k-grams count as one window.
        A null text, or one without words, has no fingerprints.
        """
        words = rf"array_remove(split(lower(coalesce({quote(column)}, '')), '\\s'), '')"
        hashes = f"transform({words}, word -> pmod(xxhash64(word), {MODULUS}L))"

        def winnow(hashes: str) -> str:
            return f"IF(size({hashes}) = 0, CAST(array() AS {_FINGERPRINTS_TYPE}), {let(self._grams(hashes), self._selected)})"

        return expr(let(hashes, winnow))

    def _grams(self, hashes: str) -> str:
        """Build SQL that hashes all k-grams at once, extending each hash by one word per step."""
        count = f"greatest(size({hashes}) - {self.k - 1}, 1)"
        gram_hashes = f"slice({hashes}, 1, {count})"
        for step in range(1, self.k):
            extend_hash = (
                f"(gram, next) -> coalesce((gram * {BASE}L + next) % {MODULUS}L, gram)"
            )
            gram_hashes = f"zip_with({gram_hashes}, slice({hashes}, {step + 1}, {count}), {extend_hash})"
        return gram_hashes

    def _selected(self, gram_hashes: str) -> str:
        # Pack each hash with its distance from the window's end as a tie-breaker, so the rightmost minimum is selected.
        last_index = self.window - 1
        sort_keys = [
            f"get({gram_hashes}, opening + {i}) * {self.window} + {last_index - i}"
            for i in range(self.window)
        ]
        min_key = f"least({', '.join(sort_keys)}, NULL)"
        window_starts = f"sequence(0, greatest(size({gram_hashes}) - {self.window}, 0))"
        positions = f"transform({window_starts}, opening -> opening + {last_index} - int({min_key} % {self.window}))"
        return f"transform(array_distinct({positions}), at -> named_struct('hash', {gram_hashes}[at], 'position', at))"


def add_fingerprints(
    documents: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add a ``marks`` column with the fingerprints of each row's full ``text``, without a shuffle.

    All rows are kept, including duplicates and rows without an id, and empty input gives empty output. Other columns
    pass through, but an existing ``marks`` column is replaced.
    """
    return documents.withColumn("marks", winnowing.marks("text"))


def format_fingerprints(column: str) -> Column:
    """Format fingerprints as a space-separated string of ``hash@position``, with the hash in hexadecimal."""
    return expr(
        f"array_join(transform({quote(column)}, mark -> concat(hex(mark.hash), '@', mark.position)), ' ')"
    )


def jaccard_similarity(left_column: str, right_column: str) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint columns, or 1.0 if both are empty."""
    left_hashes = col(quote(left_column))["hash"]
    right_hashes = col(quote(right_column))["hash"]
    intersection = array_intersect(left_hashes, right_hashes)
    union = array_union(left_hashes, right_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def find_earlier_matches(fingerprinted: DataFrame) -> DataFrame:
    """Find fingerprints that also appear in a document with a smaller id, along with their first occurrence.

    Returns ``doc_id``, ``position``, ``source_id`` and ``source_position``. Hashes are aggregated before the join, so
    even a very common k-gram yields only one row per occurrence. Rows without an id are ignored.
    """
    fingerprints = fingerprinted.selectExpr("doc_id", "inline(marks)").filter(
        "doc_id IS NOT NULL"
    )
    first_occurrences = aggregate_for_skew_join(
        fingerprints, "hash", source="min(struct(doc_id, position))"
    )
    return (
        fingerprints.join(first_occurrences, "hash")
        .filter("doc_id > source.doc_id")
        .selectExpr(
            "doc_id",
            "position",
            "source.doc_id AS source_id",
            "source.position AS source_position",
        )
    )
