import itertools
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit

from sluiceway.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from sluiceway.llm.queries import EOS_TOKEN_ID, packed_sequences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_overlapping_corpus,
    expected_corpus_texts,
)


def expected_pieces(texts, encode, max_tokens):
    for doc_id, text in texts.items():
        ids = np.array(encode(text), "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -max_tokens)})
        for piece_idx, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece_idx, start, end - start, ids[start:end].tobytes()


def validate_sequences(pieces, capacity):
    """Return pieces grouped by sequence, asserting that each sequence is contiguous and within all capacity limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        lengths = np.array([piece.length for piece in sequence_pieces])
        assert lengths.sum() <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or (lengths**2).sum() <= capacity.attention * capacity.tokens**2
        )
    return sequences


def test_best_fit_matches_brute_force():
    capacity = SequenceCapacity(
        tokens=64, documents=4, attention=0.5, weights=(1, 0.5, 2)
    )
    lengths = -np.sort(-np.random.default_rng(0).integers(1, 64, 300))
    residuals, expected = {}, []
    for piece_idx, length in enumerate(lengths):
        demand = np.array([length, 1, length**2]) / capacity.limits
        feasible_bins = {
            bin_id: residual - demand
            for bin_id, residual in residuals.items()
            if (residual >= demand).all()
        }
        best_bin = min(
            feasible_bins,
            key=lambda bin_id: np.dot(capacity.weights, feasible_bins[bin_id] ** 2),
            default=piece_idx,
        )
        residuals[best_bin] = residuals.get(best_bin, 1) - demand
        expected.append(best_bin)
    assert pack_best_fit(lengths, capacity)[0].tolist() == expected


def test_packs_each_token_once_within_capacity_limits(spark, vocabulary, ids_of):
    capacity = SequenceCapacity(tokens=64, documents=3, attention=0.6)
    rows = [
        *make_overlapping_corpus(0),
        *EDGE_CASE_ROWS,
        (9000, " a" * 63),
        (9001, " a" * 64),
        (9002, "very long " * 20_000),
    ]
    name_collision_df = documents(spark, rows).withColumns(
        {"length": lit(1), "offset": lit(2)}
    )
    packed_df = pack_documents(
        name_collision_df, vocabulary, EOS_TOKEN_ID, capacity, group_pieces=30
    )
    pieces = packed_df.collect()
    assert sorted(piece[:5] for piece in pieces) == list(
        expected_pieces(expected_corpus_texts(rows), ids_of, 64)
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_sequences(pieces, capacity).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_table(spark, vocabulary):
    assert (
        pack_documents(documents(spark, []), vocabulary, EOS_TOKEN_ID).collect() == []
    )


def test_job_on_sample_data(spark, samples, sample_texts, ids_of):
    pieces = packed_sequences(spark, samples).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_texts, ids_of, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        len(validate_sequences(pieces, SequenceCapacity()))
        <= 1.01 * sum(piece.length for piece in pieces) / 1024
    )
