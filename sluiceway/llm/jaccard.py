"""Exact Jaccard similarity self-join over word shingles, returning connected components of similar documents.

1. Count shingles across all documents in a fixed-size table of hashed counters. Each counter is an upper bound, so a
   frequent token is never classified as rare. As the corpus grows, more tokens are indexed in combinations.
2. Index each distinct set by the token combinations in its prefix (see ``prefixes``).
3. Verify sets that share a signature, first with parity sketches, which give a lower bound on their symmetric
   difference, then by exact intersection. Each set is initially compared only with its signature's pivot; later rounds
   check only pairs that are not yet connected. A large cluster of near-duplicates therefore costs about one comparison
   per member, without missing any edge that would change a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, expr

from sluiceway.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    pack_matrix,
    unpack_matrix,
)
from sluiceway.llm.components import connected_components
from sluiceway.llm.corpus import Corpus
from sluiceway.llm.prefixes import (
    PrefixScheme,
    distinct_sorted,
    quantize_counts,
    shingle_hashes,
)
from sluiceway.llm.scratch import ScratchDir, checkpoint_table
from sluiceway.llm.skew import aggregate_for_skew_join
from sluiceway.llm.text import split_batches
from sluiceway.operators.relations import broadcast_if_small
from sluiceway.operators.reshape import aggregate
from sluiceway.session import empty_frame

_STRIPE_CELLS = 1 << 16
_MAX_CELLS = 1 << 23
# Unresolved pairs are verified directly once there are at most this many per index entry.
_MAX_DIRECT_PAIRS = 8


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    rare_count: int = 32,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Each document is represented by the set of ``shingle_words``-word shingles in its full text, ASCII-lowercased and
    hashed to 64 bits. A shorter text produces one shingle. A text that is null or has no words produces an empty set
    and matches nothing. The threshold is inclusive. Tokens with a count of at most ``rare_count`` are indexed
    individually; this setting only affects performance.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its component).
    Document IDs follow ``Corpus.of``, other columns are ignored, and empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    corpus = Corpus.of(documents)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    counts = _count_shingles(corpus, shingle_words)
    frequent_count = rare_count * max(rare_count, counts.mean())
    scheme = PrefixScheme(
        min_similarity,
        int(quantize_counts(rare_count)),
        int(quantize_counts(frequent_count)),
    )
    compute_signatures = partial(
        _compute_signatures,
        shingle_words,
        scheme,
        corpus.spark.sparkContext.broadcast(quantize_counts(counts)),
    )
    doc_signatures = corpus.texts.mapInArrow(
        compute_signatures,
        "doc_id long, size int, digest binary, sketch array<long>, signatures array<long>, largest array<int>",
    )
    with ScratchDir(corpus.spark, "jaccard") as scratch:
        doc_signatures = scratch.store(doc_signatures)
        # Identical sets have identical signatures, so deduplicate them and use the smallest doc_id as the representative.
        non_empty = doc_signatures.filter("size > 0").select("doc_id", "digest")
        duplicates = non_empty.join(
            aggregate_for_skew_join(non_empty, "digest", original="min(doc_id)"),
            "digest",
        ).filter("doc_id > original")
        duplicates = broadcast_if_small(scratch.store(duplicates.drop("digest")))

        def verify_candidates(pairs: DataFrame) -> DataFrame:
            candidates = scratch.store(
                _filter_by_sketch_distance(
                    pairs,
                    doc_signatures.select("doc_id", "size", "sketch"),
                    min_similarity,
                )
            )
            if candidates.isEmpty():
                return candidates
            candidate_ids = candidates.select(
                explode(array("doc_id", "other_id")).alias("doc_id")
            ).distinct()
            texts = corpus.texts.join(
                broadcast_if_small(candidate_ids), "doc_id", "semi"
            )
            shingle_sets = scratch.store(
                texts.mapInArrow(
                    partial(_build_shingle_sets, shingle_words),
                    "doc_id long, shingles array<long>",
                )
            )
            return scratch.store(
                _verify_pairs(candidates, shingle_sets, min_similarity)
            )

        components = _find_components(
            _filter_shared_entries(
                doc_signatures.join(duplicates, "doc_id", "anti"), scratch
            ),
            verify_candidates,
            scratch,
        )
        doc_components = (
            doc_signatures.join(duplicates, "doc_id", "left")
            .selectExpr("doc_id", "size", "coalesce(original, doc_id) AS original")
            .join(
                components.withColumnRenamed("doc_id", "original"), "original", "left"
            )
            .selectExpr(
                "doc_id",
                "bigint(size) AS n_shingles",
                "coalesce(component_id, original) AS component_id",
            )
        )
        return checkpoint_table(doc_components, "jaccard-groups")


def _count_shingles(corpus: Corpus, shingle_words: int) -> np.ndarray:
    """Count the corpus's shingles in a bounded table of hashed counters, aggregating partial counts by stripe."""
    n_cells = min(
        max(_STRIPE_CELLS, 1 << (corpus.n_bytes // 32).bit_length()), _MAX_CELLS
    )

    def count_partition(batches: Iterator[pa.RecordBatch]):
        cells = np.zeros(n_cells, np.uint32)
        for batch in split_batches(batches):
            hashes, _ = shingle_hashes(batch["text"], shingle_words)
            np.add.at(cells, (hashes & n_cells - 1).view(np.int64), np.uint32(1))
        for stripe_id, stripe in enumerate(cells.reshape(-1, 1, _STRIPE_CELLS)):
            if stripe.any():
                yield pa.record_batch(
                    {"stripe": [stripe_id], "cells": [pack_matrix(stripe)]}
                )

    def sum_stripe_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_matrix(cells.as_py()).astype(np.int64)
            for batch in batches
            for cells in batch["cells"]
        )
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "cells": [pack_matrix(total)]}
        )

    schema = "stripe long, cells binary"
    stripes = (
        corpus.rows.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe_counts, schema)
    )
    counts = np.zeros((n_cells // _STRIPE_CELLS, _STRIPE_CELLS), np.float32)
    for stripe_id, cells in stripes.collect():
        counts[stripe_id] = unpack_matrix(cells)[0]
    return counts.ravel()


def _compute_signatures(
    shingle_words: int,
    scheme: PrefixScheme,
    levels: Broadcast,
    batches: Iterator[pa.RecordBatch],
):
    for batch in split_batches(batches):
        hashes, counts = shingle_hashes(batch["text"], shingle_words)
        tokens, sizes = distinct_sorted(scheme.tokens(hashes, levels.value), counts)
        set_indices, signatures, max_match_sizes = scheme.sign(tokens, sizes)
        n_signatures = np.bincount(set_indices, minlength=len(sizes))
        padded = np.append(tokens, np.uint64(0))
        starts = lengths_to_offsets(sizes)[:-1]
        digests = np.column_stack(
            [np.add.reduceat(padded, starts), np.add.reduceat(mix64(padded), starts)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes.astype(np.int32),
                "digest": [digest.tobytes() for digest in digests],
                "sketch": _build_parity_sketches(tokens, sizes),
                "signatures": list_array(signatures.view(np.int64), n_signatures),
                "largest": list_array(
                    np.minimum(max_match_sizes, np.iinfo(np.int32).max).astype(
                        np.int32
                    ),
                    n_signatures,
                ),
            }
        )


def _build_parity_sketches(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each token toggles one bit. Its length is a power of two, at least the set size."""
    n_bits = np.left_shift(1, np.frexp(np.maximum(sizes, 64) - 1)[1], dtype=np.int64)
    offsets = lengths_to_offsets(n_bits)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        tokens.view(np.int64) >> 20 & np.repeat(n_bits - 1, sizes)
    )
    return list_array(
        np.packbits(np.bincount(bit_indices, minlength=offsets[-1]) & 1).view(np.int64),
        n_bits // 64,
    )


def _build_shingle_sets(shingle_words: int, batches: Iterator[pa.RecordBatch]):
    for batch in split_batches(batches):
        shingles, sizes = distinct_sorted(*shingle_hashes(batch["text"], shingle_words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": list_array(shingles.view(np.int64), sizes),
            }
        )


def _filter_shared_entries(doc_signatures: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build the inverted index, pruning unshared signatures and entries outside their signature's size bounds."""
    entries = doc_signatures.selectExpr(
        "doc_id",
        "size",
        "inline(arrays_zip(signatures, largest)) AS (signature, largest)",
    )
    aggregations = {
        "n": "count(*)",
        "least_size": "min(size)",
        "most_size": "max(largest)",
    }
    shared_signatures = scratch.store(
        aggregate(entries, ["signature"], aggregations).filter("n > 1")
    )
    compatible_entries = entries.join(shared_signatures, "signature").filter(
        "largest >= least_size AND size <= most_size"
    )
    return scratch.store(compatible_entries.select(entries.columns))


def _find_components(
    entries: DataFrame,
    verify_candidates: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Merge components via pivots while each round halves the unresolved pairs, then verify the rest directly."""
    components = empty_frame(entries.sparkSession, "doc_id long, component_id long")
    entries = entries.withColumn("component_id", col("doc_id"))
    prev_n_unresolved, use_pivots = float("inf"), True
    while True:
        pivots = _select_pivots(entries)
        edges = verify_candidates(
            _generate_candidate_pairs(
                entries, pivots if use_pivots else entries.filter("stray")
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), scratch)
        if not use_pivots:
            return components
        # Each pivot has been checked against every other set with its signature, so drop its entry for that signature.
        remaining = entries.join(pivots, ["signature", "doc_id"], "anti").select(
            "signature", "doc_id", "size", "largest"
        )
        remaining = remaining.join(components, "doc_id", "left").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        entries = scratch.store(_get_unresolved_entries(scratch.store(remaining)))
        signature_counts = entries.groupBy("signature").agg(
            count("*").alias("n"), count_if("stray").alias("strays")
        )
        n_entries, n_unresolved = signature_counts.selectExpr(
            "sum(n)", "sum(CAST(n AS double) * strays)"
        ).first()
        if not n_unresolved:
            return components
        prev_n_unresolved, use_pivots = (
            n_unresolved,
            _MAX_DIRECT_PAIRS * n_entries < n_unresolved < prev_n_unresolved / 2,
        )


def _select_pivots(entries: DataFrame) -> DataFrame:
    """Select the set that minimizes ``size - largest`` for each signature. Among near-duplicates, this is the original."""
    pivot_expr = "min_by(struct(doc_id, size, largest, component_id), struct(size - largest, doc_id))"
    return aggregate_for_skew_join(entries, "signature", best=pivot_expr).select(
        "signature", "best.*"
    )


def _get_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Return entries size-compatible with another component. ``stray`` flags those outside their signature's largest component."""
    component_stats = aggregate_for_skew_join(
        entries,
        "signature",
        "component_id",
        n="count(*)",
        least="min(size)",
        most="max(largest)",
    )
    signature_stats = aggregate_for_skew_join(
        component_stats,
        "signature",
        main="max_by(component_id, struct(n, component_id))",
        n_parts="count(*)",
    )
    size_bounds = aggregate_for_skew_join(
        component_stats.join(signature_stats.filter("n_parts > 1"), "signature"),
        "signature",
        main="max(main)",
        least="min(least)",
        most="max(most)",
        least_stray="min(least) FILTER (WHERE component_id != main)",
        most_stray="max(most) FILTER (WHERE component_id != main)",
    )
    return (
        entries.join(size_bounds, "signature")
        .withColumn("stray", expr("component_id != main"))
        .filter(
            "IF(stray, largest >= least AND size <= most, largest >= least_stray AND size <= most_stray)"
        )
        .select(*entries.columns, "stray")
    )


def _generate_candidate_pairs(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Return distinct entry-probe pairs that share a signature, have compatible sizes and are not yet connected."""
    probes = probes.selectExpr(
        "signature", "struct(doc_id, size, largest, component_id) AS probe"
    )
    return (
        entries.join(probes, "signature")
        .filter(
            "component_id != probe.component_id AND size <= probe.largest AND probe.size <= largest"
        )
        .selectExpr("doc_id", "probe.doc_id AS other_id")
        .distinct()
    )


def _filter_by_sketch_distance(
    pairs: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that may meet the threshold, based on their parity sketches.

    The Hamming distance between sketches XOR-folded to the same length is a lower bound on the sets' symmetric difference.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_length = "least(size(sketch), size(other.sketch))"

    def build_xor_fold_expr(sketch_col: str) -> str:
        return f"aggregate(sequence(i, size({sketch_col}) - 1, {min_length}), 0L, (bits, j) -> bits ^ {sketch_col}[j])"

    differing_bits = f"bit_count({build_xor_fold_expr('sketch')} ^ {build_xor_fold_expr('other.sketch')})"
    hamming_distance = (
        f"aggregate(sequence(0, {min_length} - 1), 0L, (n, i) -> n + {differing_bits})"
    )
    return (
        pairs.join(sketches, "doc_id")
        .join(
            sketches.selectExpr("doc_id AS other_id", "struct(size, sketch) AS other"),
            "other_id",
        )
        .filter(
            f"{denominator + numerator}L * {hamming_distance} <= {denominator - numerator}L * (size + other.size)"
        )
        .select("doc_id", "other_id")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Pivot sets are joined last, when the skew from a pivot's many pairs is detectable from partition sizes in bytes.
    """
    numerator, denominator = threshold.as_integer_ratio()
    scaled_overlap = (
        f"{numerator + denominator}L * size(array_intersect(shingles, others))"
    )
    return (
        pairs.join(shingle_sets, "doc_id")
        .join(
            shingle_sets.selectExpr("doc_id AS other_id", "shingles AS others"),
            "other_id",
        )
        .filter(f"{scaled_overlap} >= {numerator}L * (size(shingles) + size(others))")
        .select("doc_id", "other_id")
    )
