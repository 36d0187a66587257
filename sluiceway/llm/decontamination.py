"""Fuzzy matching of benchmark items in documents, using q-gram filtering and banded alignment.

A probe of ``m`` characters that occurs with at most ``k`` edits shares at least ``m + 1 - q (k + 1)`` of its q-grams
with the text, all within ``k + 1`` adjacent diagonals (the q-gram lemma; Rasmussen, Stoye and Myers, "Efficient
q-gram Filters for Finding All Epsilon-Matches over a Given Length"). Shared q-grams are counted in overlapping bands
of diagonals, and only bands that reach this threshold are aligned. The filter has no false negatives.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sluiceway.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    lengths_to_offsets,
    run_indices,
    ranges,
)
from sluiceway.llm.corpus import prepare, text_or_empty
from sluiceway.llm.scratch import checkpoint_table
from sluiceway.llm.text import sliding_uint64_view, split_batches
from sluiceway.operators.relations import broadcast_if_small

_MATCH_SCHEMA = "doc_id long, item_id long, end long, length long, edits long"
_MAX_HITS = 1 << 20
_BANDS_PER_ALIGNMENT = 2048
_SPACE = ord(" ")


@dataclass(frozen=True)
class EditBudget:
    """Thresholds for matching a benchmark item, applied after normalizing case and whitespace.

    An item shorter than twice ``probe_chars`` is a single probe. Longer items are split into probes of at least
    ``probe_chars`` with 50% overlap, so large partial matches are also found. A probe may differ by ``error_rate``
    edits per character, capped to keep the q-gram threshold positive. Items shorter than ``min_chars`` are ignored
    because they would match by chance.
    """

    error_rate: float = 0.1
    q: int = 8
    probe_chars: int = 100
    min_chars: int = 24

    def __post_init__(self):
        if not (
            1 <= self.q <= min(8, self.min_chars, self.probe_chars)
            and 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(
                "q must be from 1 to 8 and fit the shortest probe, and the error rate below 1 / q"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each probe length."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return the start and length of each probe for an item of the given length."""
        n_halves = 2 * max(1, length // self.probe_chars)
        bounds = [length * i // n_halves for i in range(n_halves + 1)]
        return (
            [(start, end - start) for start, end in zip(bounds, bounds[2:])]
            if length >= self.min_chars
            else []
        )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found anywhere in its text.

    The output has ``doc_id``, ``item_id``, and the best probe's ``end`` (a code point offset in the document),
    ``length`` and ``edits``. The best probe has the fewest edits per character, with ties going to the earliest match.
    The benchmark is sized up front and broadcast in blocks of about ``block_chars`` characters; documents are scanned
    once per block and never shuffled.

    Null or empty texts on either side never match. Null ids are preserved. Duplicate items count once, while duplicate
    documents each produce their own rows. Other columns are ignored. If either input is empty, so is the result.
    """
    spark = prepare(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    items = benchmark.select(col("item_id").cast("long"), text_or_empty())
    n_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )

    def search_block(block_id: int) -> DataFrame:
        block = (
            items.filter(pmod(xxhash64("text"), lit(n_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        return texts.mapInArrow(
            partial(
                _find_matches, spark.sparkContext.broadcast({"items": block}), budget
            ),
            _MATCH_SCHEMA,
        )

    return reduce(lambda acc, df: acc.union(df), map(search_block, range(n_blocks)))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Add a ``contaminated`` column that is true if any row with the same ``doc_id`` contains a benchmark item.

    All rows are kept, and rows with a null id are treated as one group. An existing ``contaminated`` column is replaced.
    """
    matches = checkpoint_table(
        benchmark_matches(documents, benchmark, budget).select("doc_id").distinct(),
        "contaminated",
    )
    matches = broadcast_if_small(matches.select("doc_id", lit(True).alias("found")))
    joined = documents.join(
        matches, documents["doc_id"].eqNullSafe(matches["doc_id"]), "left"
    )
    flagged = joined.withColumn("contaminated", matches["found"].isNotNull())
    return flagged.drop(matches["doc_id"], matches["found"])


def _find_matches(
    shared: Broadcast, budget: EditBudget, batches: Iterator[pa.RecordBatch]
):
    # Cache the index in the broadcast value, which a Python worker reuses across tasks.
    if "index" not in shared.value:
        shared.value["index"] = ProbeIndex(shared.value["items"], budget)
    index = shared.value["index"]
    for batch in split_batches(batches, 2 << 20):
        text_idx, item_idx, end, length, edits = index.best_matches(batch["text"])
        columns = [
            batch["doc_id"].take(text_idx),
            index.item_ids.take(item_idx),
            end,
            length,
            edits,
        ]
        yield pa.record_batch(columns, ["doc_id", "item_id", "end", "length", "edits"])


@dataclass(frozen=True)
class _NormalizedTexts:
    """Texts as lowercase code points with whitespace collapsed, plus a mapping back to the original offsets."""

    codes: np.ndarray
    offsets: np.ndarray
    dropped: np.ndarray
    raw_offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, char_map: np.ndarray, trim: bool = False
    ) -> _NormalizedTexts:
        texts = [
            text.decode(errors="replace")
            for text in column.cast(pa.large_binary()).to_pylist()
        ]
        texts = [text.strip() for text in texts] if trim else texts
        raw_offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        codes = char_map.take(np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"))
        is_repeated_space = np.zeros(len(codes) + 1, bool)
        is_repeated_space[1:-1] = (codes[1:] == _SPACE) & (codes[:-1] == _SPACE)
        is_repeated_space[raw_offsets] = False
        dropped = np.flatnonzero(is_repeated_space)
        codes = codes[~is_repeated_space[:-1]] if len(dropped) else codes
        return cls(
            codes,
            raw_offsets - np.searchsorted(dropped, raw_offsets),
            dropped,
            raw_offsets,
        )

    def grams(self, q: int) -> np.ndarray:
        """Return the q-gram at each position, hashing each character to a byte. Collisions only add false positives."""
        char_hashes = np.append(
            (self.codes ^ self.codes >> 7).astype(np.uint8), np.zeros(8 - q, np.uint8)
        )
        return sliding_uint64_view(char_hashes) << 8 * (8 - q)

    def original_end(self, text_idx: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Map exclusive end offsets in ``codes`` to offsets within each original text."""
        return (
            end
            + np.searchsorted(self.dropped - np.arange(len(self.dropped)), end)
            - self.raw_offsets[text_idx]
        )


class ProbeIndex:
    """An inverted q-gram index over the probes of one block of benchmark items."""

    def __init__(self, items: pa.Table, budget: EditBudget):
        self.item_ids = items["item_id"].combine_chunks()
        self._q = budget.q
        self._folding = np.arange(sys.maxunicode + 1, dtype=np.int32)
        # All cased letters and whitespace characters are in the first two Unicode planes.
        self._folding[: 2 << 16] = [
            _SPACE if c.isspace() else ord(c.lower()[0])
            for c in map(chr, range(2 << 16))
        ]
        self._items = _NormalizedTexts.of(items["text"], self._folding, trim=True)
        probes = [
            (item_idx, offset + start, length)
            for item_idx, (offset, size) in enumerate(
                zip(self._items.offsets, np.diff(self._items.offsets).tolist())
            )
            for start, length in budget.probes(size)
        ]
        self._item, self._start, self._length = (
            np.array(probes, np.int64).reshape(-1, 3).T
        )
        self._edits = budget.edits(self._length)
        self._needed = self._length + 1 - self._q * (self._edits + 1)
        # A band is two adjacent bins of diagonals, and a bin is wider than any edit budget.
        self._bin_bits = int(self._edits.max(initial=0)).bit_length()
        self._reach = int((self._length + self._edits).max(initial=1))

        n_grams = self._length - self._q + 1
        probe_idx = run_indices(n_grams)
        positions = ranges(self._start, n_grams)
        self._slot_bits = min(len(positions).bit_length() + 6, 24)
        slots = self._slots(self._items.grams(self._q)[positions])
        order = np.argsort(slots)
        self._probe, self._depth = (
            probe_idx[order],
            (positions - self._start[probe_idx])[order],
        )
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_offsets) > 0

    def best_matches(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, item index and best probe's end, length and edits for each matching pair."""
        texts = _NormalizedTexts.of(column, self._folding)
        bands = np.unique(
            np.concatenate([np.empty((0, 3), np.int64), *self._bands(texts)]), axis=0
        )
        batch_starts = range(0, len(bands), _BANDS_PER_ALIGNMENT)
        alignments = [
            self._align(texts, *bands[start : start + _BANDS_PER_ALIGNMENT].T)
            for start in batch_starts
        ]
        text_idx, probe_idx, end, edits = np.concatenate(
            [np.empty((4, 0), np.int64), *alignments], axis=1
        )
        item_idx = self._item[probe_idx]
        length = self._length[probe_idx]
        order = np.lexsort([end, edits / length, item_idx, text_idx])
        best = order[find_equal_runs(text_idx[order], item_idx[order])[0]]
        return (
            text_idx[best],
            item_idx[best],
            texts.original_end(text_idx[best], end[best]),
            length[best],
            edits[best],
        )

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        grams ^= grams >> 32
        grams *= GOLDEN_GAMMA
        grams >>= 64 - self._slot_bits
        return grams.view(np.int64)

    def _bands(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield (text index, probe index, first diagonal) rows for bands that reach their probe's q-gram threshold."""
        slots = self._slots(texts.grams(self._q))
        positions = np.flatnonzero(self._occupied[slots])
        slots = slots[positions]
        slot_starts = self._slot_offsets[slots].astype(np.int64)
        counts = self._slot_offsets[slots + 1] - slot_starts
        # Add padding between texts so that no band contains hits from more than one.
        padding = self._reach + (2 << self._bin_bits)
        padded_offsets = texts.offsets + padding * np.arange(1, len(texts.offsets) + 1)
        padded_positions = positions + padding * (
            1 + run_indices(np.diff(np.searchsorted(positions, texts.offsets)))
        )

        # Repetitive text produces many hits, so count them in chunks that overlap by the maximum match length.
        starts, lengths = find_equal_runs(lengths_to_offsets(counts)[:-1] // _MAX_HITS)
        stops = np.searchsorted(
            positions, positions[starts + lengths - 1] + self._reach
        )
        for chunk in map(slice, starts, stops):
            hits = ranges(slot_starts[chunk], counts[chunk])
            diagonals = (
                np.repeat(padded_positions[chunk], counts[chunk]) - self._depth[hits]
            )
            bins = np.sort(self._probe[hits] << 40 | diagonals >> self._bin_bits)
            run_starts, hit_counts = find_equal_runs(bins)
            bins = bins[run_starts]
            hit_counts[:-1] += np.where(bins[1:] == bins[:-1] + 1, hit_counts[1:], 0)
            bins = bins[hit_counts >= self._needed[bins >> 40]]
            diagonal = (bins & (1 << 40) - 1) << self._bin_bits
            text_idx = np.searchsorted(padded_offsets - padding, diagonal, "right") - 1
            yield np.column_stack(
                [text_idx, bins >> 40, diagonal - padding * (text_idx + 1)]
            )

    def _align(
        self,
        texts: _NormalizedTexts,
        text_idx: np.ndarray,
        probe_idx: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized banded alignment; return text index, probe index, end and edits for matches within budget."""
        max_edits = int(self._edits[probe_idx].max())
        length = self._length[probe_idx]
        width = (2 << self._bin_bits) + 2 * max_edits
        max_length = int(length.max())
        positions = diagonal - max_edits + np.arange(max_length + width)[:, None]
        in_bounds = (positions >= texts.offsets[text_idx]) & (
            positions < texts.offsets[text_idx + 1]
        )
        region = np.where(in_bounds, texts.codes.take(positions, mode="clip"), -1)
        pattern = self._items.codes.take(
            self._start[probe_idx] + np.arange(max_length)[:, None], mode="clip"
        )

        # Fill the edit distance matrix row by row, indexed by diagonal. A match may start on any diagonal at no cost.
        costs = np.zeros((width, len(probe_idx)), np.int32)
        final_costs = np.empty_like(costs)
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        for row in range(max_length):
            row_costs = costs + (region[row : row + width] != pattern[row])
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.minimum.accumulate(row_costs - band_offsets) + band_offsets
            np.copyto(final_costs, costs, where=length == row + 1)
        edits = final_costs.min(axis=0)
        end = diagonal - max_edits + length + final_costs.argmin(axis=0)
        return np.stack(
            [text_idx, probe_idx, np.minimum(end, texts.offsets[text_idx + 1]), edits]
        )[:, edits <= self._edits[probe_idx]]
