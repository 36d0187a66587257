"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document mask is the sum of
its pieces' squared lengths. Pieces are processed longest first. Among the open sequences with enough of every
capacity, each piece is assigned to the one that minimizes the weighted residual norm (Panigrahy et al., "Heuristics
for Vector Bin Packing").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sluiceway.llm.arrays import binary_array, lengths_to_offsets, run_indices, ranges
from sluiceway.llm.corpus import Corpus
from sluiceway.llm.scratch import checkpoint_table
from sluiceway.llm.text import split_batches
from sluiceway.llm.tokens import SharedTokenizer

_TOKENIZE_BATCH_BYTES = 2 << 20
_GROUPS_PER_SALT = 64


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each capacity's unused fraction in the best-fit score.

    ``attention`` is a fraction of the cost of one full-length piece. A piece that exceeds it gets its own sequence.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self):
        if min(self.tokens, self.documents) < 1 or self.attention <= 0:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention * self.tokens**2], float
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = 16_000,
) -> DataFrame:
    """Tokenize each document in full, append the EOS token ``end_id``, and assign each piece to a sequence.

    Only documents longer than a sequence are split; every piece but the first is always full-length. Full-length
    pieces get their own sequences. The rest are stratified by length into groups of about ``group_pieces``, so each
    group matches the corpus's length distribution, and the groups are packed in parallel using only the lengths.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` in its document, ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` in that sequence. A null or empty text yields only
    ``end_id``. Ties between pieces go to the smaller ``doc_id``, and ties between sequences go to the older one.
    Document ids follow ``Corpus.of``, other columns are ignored, and empty input produces no rows.
    """
    corpus = Corpus.of(documents)
    tokenize_and_split = partial(
        _pieces, SharedTokenizer(corpus.spark, tokenizer_path, end_id), capacity.tokens
    )
    pieces = corpus.decodable_texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    # Checkpoint to make the generated ids stable. Each sequence uses the id of its first piece.
    pieces = checkpoint_table(
        pieces.withColumn("piece_id", monotonically_increasing_id()), "token-pieces"
    )
    short_pieces = pieces.filter(col("length") < capacity.tokens)
    full_pieces = pieces.filter(col("length") == capacity.tokens)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending")])
        piece_ids = group["piece_id"].to_numpy()
        head_indices, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        return pa.table(
            {
                "piece_id": piece_ids,
                "sequence_id": piece_ids[head_indices],
                "offset": offsets,
            }
        )

    groups = _assign_groups_round_robin(
        short_pieces.select("piece_id", "doc_id", "length"),
        math.ceil(corpus.n_documents / group_pieces),
    )
    assignments = groups.groupBy("group").applyInArrow(
        pack_group, "piece_id long, sequence_id long, offset long"
    )
    full_sequences = full_pieces.withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    return (
        short_pieces.join(assignments, "piece_id")
        .unionByName(full_sequences)
        .drop("piece_id")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its own token offset."""
    limits = capacity.limits
    scales = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )[:, :, None]
    head_indices = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    # Residual capacity and first piece of each open sequence, in creation order.
    residual = np.empty((3, len(lengths)))
    sequence_heads = np.empty(len(lengths), np.int64)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(residual[0, :n_open] >= demand[0])
        remaining = residual.take(candidates, axis=1) - demand
        norms = np.where(
            (remaining >= 0).all(axis=0), scales @ (remaining * remaining), np.inf
        )
        if len(norms) and np.isfinite(norms.min()):
            seq_idx = candidates[norms.argmin()]
        else:
            seq_idx, n_open = n_open, n_open + 1
            residual[:, seq_idx], sequence_heads[seq_idx] = limits, piece_idx
        head_indices[piece_idx], offsets[piece_idx] = (
            sequence_heads[seq_idx],
            capacity.tokens - residual[0, seq_idx],
        )
        residual[:, seq_idx] -= demand[:, 0]
    return head_indices, offsets


def _pieces(tokenizer: SharedTokenizer, limit: int, batches: Iterator[pa.RecordBatch]):
    for batch in split_batches(batches, _TOKENIZE_BATCH_BYTES):
        ids, counts = tokenizer.encode(batch["text"])
        n_pieces = -(-counts // limit)
        row_idx = run_indices(n_pieces)
        piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
        end = counts[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * limit
        start = np.maximum(end - limit, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": binary_array(ids, lengths_to_offsets(end - start)),
            }
        )


def _assign_groups_round_robin(pieces: DataFrame, n_groups: int) -> DataFrame:
    """Assign pieces of each length to groups round-robin. With many groups, salt the length to avoid hot keys."""
    n_salts = max(1, math.ceil(n_groups / _GROUPS_PER_SALT))
    groups_per_salt = max(1, math.ceil(n_groups / n_salts))
    salt = pmod(xxhash64("doc_id"), lit(n_salts))
    slot = row_number().over(
        Window.partitionBy(salt, "length").orderBy("doc_id")
    ) + col("length")
    return pieces.withColumn("group", salt * groups_per_salt + slot % groups_per_salt)
