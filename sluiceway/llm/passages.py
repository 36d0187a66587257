"""Deduplicate passages across documents using sharded Aho-Corasick automata, keeping the earliest document's copy.

1. *Match.* Sliding word windows are grouped into segments by anchor phrase. Only segments whose anchor occurs in
   multiple documents are compared: as a whole when identical, and window by window otherwise. Consecutive matching
   windows are merged into passages of the earliest document.
2. *Compile.* Documents are hash-partitioned into shards. Each shard receives one copy of every passage matched by its
   documents and compiles the passages into word-level automata.
3. *Scan.* Each document is scanned with its shard's automata, which find occurrences by exact word comparison.
   Hashes only generate candidates, so a collision cannot remove text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from sluiceway.functions.sql import quote
from sluiceway.llm.arrays import (
    binary_array,
    combine,
    find_equal_runs,
    list_array,
    lengths_to_offsets,
    run_indices,
    ranges,
)
from sluiceway.llm.corpus import Corpus
from sluiceway.llm.scratch import ScratchDir, checkpoint_table
from sluiceway.llm.skew import aggregate_for_skew_join
from sluiceway.llm.text import (
    MinimizerSegments,
    WordIndex,
    rolling_hashes,
    split_batches,
    slices,
)

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# Longer passages are split into overlapping chunks to bound the automaton's depth.
_PASSAGE_WINDOWS = 2048
# Limit the text per automaton so that each distinct word can be mapped to its own code point.
_AUTOMATON_BYTES = 1 << 20


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched against the original
    input. Repeats within a single document are kept. Returns one row per document: ``doc_id``, the remaining ``text``
    with its original whitespace, the input's ``n_words``, ``n_removed``, and the ``removed`` spans as half-open
    ranges of word indices.

    Null text is treated as empty, text shorter than the window is unchanged, and long text is searched in full.
    Document ids follow ``Corpus.of``. Other columns pass through unless their names collide with a result column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(documents)
    shards = _DocumentShards(corpus.parts_of(shard_bytes))
    with ScratchDir(corpus.spark, "passage-search") as scratch:
        passages = _merge_adjacent_matches(
            _matches(corpus, window, shards, scratch), window
        )
        routes = checkpoint_table(
            passages.select(shards.of("doc_id"), "owner", "start", "length").distinct(),
            "passage-routes",
        )

    schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        quote(name) for name in corpus.rows.columns if name.lower() not in schema.names
    ]
    rows = corpus.rows.select(
        "doc_id", "text", struct("doc_id", *passthrough_cols).alias("others")
    )
    requests = routes.select(shards.of("owner"), "owner", "start", "length").distinct()
    texts = shards.visit(
        rows,
        requests,
        _extract_passage_texts,
        "owner long, start long, length long, passage binary",
    )
    patterns = routes.join(texts, ["owner", "start", "length"]).select(
        "shard", "owner", "passage"
    )
    deduplicated = shards.visit(
        rows, patterns, _remove_passages, schema.add(rows.schema["others"])
    )
    return deduplicated.select(
        *deduplicated.columns[:-1], *(f"others.{name}" for name in passthrough_cols)
    )


class _DocumentShards:
    """Hash-partitions documents by id, so a hot source or a cluster of duplicates is spread across all shards."""

    def __init__(self, count: int):
        self._count = count

    def of(self, id_col: str) -> Column:
        return coalesce(pmod(xxhash64(id_col), lit(self._count)), lit(0)).alias("shard")

    def visit(
        self,
        documents: DataFrame,
        requests: DataFrame,
        func: Callable,
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup ``documents`` and ``requests`` by shard and apply ``func`` to each pair of groups."""
        shards = documents.select("*", self.of("doc_id")).groupBy("shard")
        return shards.cogroup(requests.groupBy("shard")).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def _matches(
    corpus: Corpus, window: int, shards: _DocumentShards, scratch: ScratchDir
) -> DataFrame:
    """Find runs of ``n_windows`` windows at word ``start`` of ``doc_id`` matching an earlier document at ``first``."""
    segments = corpus.texts.mapInArrow(
        partial(_extract_segments, window),
        "doc_id long, start long, n_windows long, anchor long, digest long, strand long",
    )
    segments = scratch.store(segments)
    anchors = aggregate_for_skew_join(
        segments,
        "anchor",
        recurs="min(doc_id) < max(doc_id)",
        varies="min(digest) < max(digest)",
    )
    segments = scratch.store(
        segments.join(anchors.filter("recurs"), "anchor").drop("anchor", "recurs")
    )
    segments = scratch.store(_with_first_occurrence(segments))

    # When segments with the same anchor differ, only each variant's first occurrence needs window-level comparison.
    variants = segments.filter("varies AND doc_id = first.doc_id")
    windows = shards.visit(
        corpus.texts,
        variants.select(shards.of("doc_id"), "doc_id", "start", "n_windows", "strand"),
        partial(_hash_windows, window),
        "doc_id long, strand long, start long, digest long",
    )
    windows = _with_first_occurrence(scratch.store(windows)).withColumn(
        "n_windows", lit(1)
    )
    columns = ["doc_id", "strand", "start", "n_windows", "first"]
    return (
        segments.select(columns)
        .union(windows.select(columns))
        .filter("doc_id > first.doc_id")
    )


def _with_first_occurrence(df: DataFrame) -> DataFrame:
    return df.join(
        aggregate_for_skew_join(df, "digest", first="min(struct(doc_id, start))"),
        "digest",
    )


def _merge_adjacent_matches(matches: DataFrame, window: int) -> DataFrame:
    """Merge matches contiguous in both documents into passages of ``length`` words at ``start`` in ``owner``."""
    matches = matches.selectExpr(
        "doc_id",
        "strand",
        "first.doc_id AS owner",
        "first.start AS start",
        "start - first.start AS shift",
        "n_windows",
    )
    window_spec = Window.partitionBy("doc_id", "strand", "owner", "shift").orderBy(
        "start"
    )
    return (
        matches.withColumn(
            "skipped",
            col("start") + col("n_windows") - F.sum("n_windows").over(window_spec),
        )
        .groupBy(
            "doc_id",
            "strand",
            "owner",
            "shift",
            "skipped",
            expr(f"start div {_PASSAGE_WINDOWS}"),
        )
        .agg(
            F.min("start").alias("start"),
            (F.sum("n_windows") + window - 1).alias("length"),
        )
    )


def _extract_segments(window: int, batches: Iterator[pa.RecordBatch]):
    """Yield each document's distinct segments.

    A segment repeated within a document is emitted once, with its own ``strand``. This prevents its matches from
    being merged with adjacent ones, so the automata find them at every occurrence of the segment.
    """
    # Longer anchor phrases produce fewer chance matches; shorter ones produce fewer segments.
    anchor_length = max(1, window * 2 // 5)
    for batch in split_batches(batches):
        words = WordIndex.of(batch["text"])
        hashes = words.hashes()
        phrase_hashes = rolling_hashes(hashes, anchor_length)
        window_hashes = rolling_hashes(hashes, window)
        minimizers = MinimizerSegments.of(
            phrase_hashes, anchor_length, window, words.offsets[:-1], words.offsets[1:]
        )
        # The first and last windows together cover the whole segment.
        boundary_hashes = combine(
            window_hashes[minimizers.start],
            window_hashes[minimizers.start + minimizers.n_windows - 1],
        )
        digests = combine(boundary_hashes, minimizers.n_windows.astype(np.uint64)).view(
            np.int64
        )
        order = np.lexsort([digests, minimizers.text])
        run_starts, counts = find_equal_runs(minimizers.text[order], digests[order])
        segments = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(minimizers.text),
                "start": minimizers.start - words.offsets[minimizers.text],
                "n_windows": minimizers.n_windows,
                "anchor": phrase_hashes[minimizers.anchor].view(np.int64),
                "digest": digests,
            }
        )
        yield segments.take(order[run_starts]).append_column(
            "strand", np.where(counts > 1, digests[order[run_starts]], 0)
        )


def _get_document_words(
    shard: pa.Table, doc_ids: pa.ChunkedArray
) -> tuple[WordIndex, np.ndarray]:
    """Return a word index of the requested documents, and the first-word offset for each entry in ``doc_ids``."""
    shard = shard.select(["doc_id", "text"]).filter(pc.is_in(shard["doc_id"], doc_ids))
    words = WordIndex.of(shard["text"])
    return words, words.offsets[pc.index_in(doc_ids, shard["doc_id"]).to_numpy()]


def _hash_windows(window: int, shard: pa.Table, segments: pa.Table) -> pa.Table:
    words, doc_offsets = _get_document_words(shard, segments["doc_id"])
    n_windows = segments["n_windows"].to_numpy()
    segment_idx = run_indices(n_windows)
    starts = ranges(segments["start"].to_numpy(), n_windows)
    digests = rolling_hashes(words.hashes(), window)[doc_offsets[segment_idx] + starts]
    segment_cols = {
        name: segments[name].take(segment_idx) for name in ("doc_id", "strand")
    }
    return pa.table(segment_cols | {"start": starts, "digest": digests.view(np.int64)})


def _extract_passage_texts(shard: pa.Table, passages: pa.Table) -> pa.Table:
    words, doc_offsets = _get_document_words(shard, passages["owner"])
    span_starts = doc_offsets + passages["start"].to_numpy()
    byte_ranges = zip(
        words.starts[span_starts],
        words.ends[span_starts + passages["length"].to_numpy() - 1],
    )
    texts = pa.array(
        [words.texts.data[start:end].tobytes() for start, end in byte_ranges],
        pa.binary(),
    )
    return passages.select(["owner", "start", "length"]).append_column("passage", texts)


def _to_code_points(word_ids: pa.Array) -> str:
    """Encode each word id as one code point, mapping null (out-of-vocabulary) ids to a shared sentinel."""
    return (
        (word_ids.fill_null(-1).to_numpy() + 2)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def _find_occurrences(
    words: WordIndex, passages: pa.Table
) -> Iterator[tuple[int, int, slice]]:
    """Yield the document index, earliest owner id and word span for every occurrence of a passage."""
    patterns = WordIndex.of(passages["passage"])
    encoded = patterns.column().dictionary_encode()
    symbols = _to_code_points(encoded.indices)
    offsets = patterns.offsets.tolist()
    automaton = ahocorasick.Automaton()
    for start, end, owner in zip(offsets, offsets[1:], passages["owner"].to_pylist()):
        pattern = symbols[start:end]
        payload = (owner, end - start)
        automaton.add_word(pattern, min(payload, automaton.get(pattern, payload)))
    automaton.make_automaton()

    symbols = _to_code_points(pc.index_in(words.column(), encoded.dictionary))
    offsets = words.offsets.tolist()
    for doc_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for last_idx, (owner, length) in automaton.iter(symbols[start:end]):
            yield doc_idx, owner, slice(
                start + last_idx + 1 - length, start + last_idx + 1
            )


def _remove_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    words = WordIndex.of(shard["text"])
    doc_ids = shard["doc_id"].to_pylist()
    is_duplicate = np.zeros(len(words.starts), bool)
    for chunk in slices(passages["passage"], _AUTOMATON_BYTES):
        for doc_idx, owner, span in _find_occurrences(words, passages[chunk]):
            if owner < doc_ids[doc_idx]:
                is_duplicate[span] = True

    # Insert a False sentinel after each document so that spans cannot cross document boundaries.
    edges = np.flatnonzero(
        np.diff(np.insert(is_duplicate, words.offsets[1:], False), prepend=False)
    )
    doc_idx = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), edges[::2], "right"
        )
        - 1
    )
    span_starts = edges[::2] - doc_idx
    span_ends = edges[1::2] - doc_idx
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[doc_idx], span_ends - words.offsets[doc_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": _remove_word_spans(words, doc_idx, span_starts, span_ends),
            "n_words": words.counts,
            "n_removed": np.bincount(
                doc_idx, span_ends - span_starts, len(shard)
            ).astype(np.int64),
            "removed": list_array(spans, np.bincount(doc_idx, minlength=len(shard))),
            "others": shard["others"],
        }
    )


def _remove_word_spans(
    words: WordIndex,
    doc_idx: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Return the texts with each word span ``[span_starts, span_ends)`` and its trailing whitespace removed."""
    texts = words.texts
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[span_ends], texts.ends[doc_idx]
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[texts.ends] = False
    for start, end in zip(byte_starts, byte_ends):
        keep_mask[start:end] = False
    lengths = (
        texts.ends
        - texts.starts
        - np.bincount(doc_idx, byte_ends - byte_starts, len(texts.ends)).astype(
            np.int64
        )
    )
    return binary_array(texts.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )
