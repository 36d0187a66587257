"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Uses the FTRL-Proximal update (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Features are
n-grams of lower-cased words and of word shapes. Shape features generalise to out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from sluiceway.llm.arrays import (
    combine,
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    run_indices,
)
from sluiceway.llm.corpus import Corpus, prepare, text_or_empty
from sluiceway.llm.scratch import ScratchDir
from sluiceway.llm.text import TextBuffer, WordIndex, slices

_SHARD_BYTES = 12 << 20


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``order`` words into ``2 ** bits`` feature columns, plus an intercept column."""

    order: int = 2
    bits: int = 20

    @property
    def n_columns(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row.

        Each n-gram value is the square root of its relative frequency.
        """
        words = WordIndex.of(texts)
        word_hashes = TextBuffer.of(texts, lower=True).hashes(
            words.starts, words.ends - words.starts
        )
        row_keys = run_indices(words.counts).astype(np.uint64) << 32
        coords = [np.arange(len(texts), dtype=np.uint64) << 32 | 1 << self.bits]
        for tokens in (word_hashes, _hash_word_shapes(words, word_hashes)):
            ngrams = tokens
            for offset in range(self.order):
                ngrams = combine(ngrams[:-1], tokens[offset:]) if offset else ngrams
                coords.append(
                    (row_keys[offset:] | ngrams >> 64 - self.bits)[
                        row_keys[offset:] == row_keys[: len(ngrams)]
                    ]
                )
        coords = np.sort(np.concatenate(coords)).view(np.int64)
        starts, counts = find_equal_runs(coords)
        coords = coords[starts]
        rows, columns = coords >> 32, coords & 0xFFFFFFFF
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        values[columns == 1 << self.bits] = 1.0
        return rows, columns, values


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def curvature(self, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2

    def leader(self, z: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative linearised loss."""
        return (np.clip(z, -self.l1, self.l1) - z) / curvature

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on ``(columns, values, label)`` examples and return each column's ``z`` and curvature."""
        state = np.zeros((n_columns, 2))
        for columns, values, label in examples * self.epochs:
            z, grad_sq_sum = state.take(columns, axis=0).T
            prev_curvature = self.curvature(grad_sq_sum)
            weights = self.leader(z, prev_curvature)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            grad_sq_sum = grad_sq_sum + gradient * gradient
            state[columns, 0] = (
                z + gradient - (self.curvature(grad_sq_sum) - prev_curvature) * weights
            )
            state[columns, 1] = grad_sq_sum
        return state[:, 0], self.curvature(state[:, 1])


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per hashed feature, so model size is independent of corpus size."""

    features: NgramHasher
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, computed per row from the full ``text``.

        Requires no shuffle and preserves all rows, including duplicates and rows with a null id. Null or empty texts
        are scored using only the intercept. Other columns pass through, but an existing ``score`` is replaced.
        """
        features = self.features
        weights = prepare(documents.sparkSession).sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slices(texts):
                    rows, columns, values = features.of(texts[chunk])
                    yield pa.array(
                        _sigmoid(np.bincount(rows, weights.value[columns] * values))
                    )

        return documents.withColumn("score", quality_score(text_or_empty()))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
    features: NgramHasher = NgramHasher(),
    learner: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a binary classifier on ``documents``, with targets from column ``label`` of ``labels``.

    The inputs are joined on ``doc_id``, and up to ``max_examples`` labelled documents are sampled by id hash. The
    sample is split into shards that train in parallel. The final weights minimise the sum of the shards' objectives.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels for an id resolve
    to the maximum. Row identity follows ``Corpus.of``. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard, examples = shard.sort_by("turn"), []
        for chunk in slices(shard["text"]):
            rows, columns, values = features.of(shard["text"][chunk])
            row_offsets = lengths_to_offsets(np.bincount(rows))[1:-1]
            columns = np.split(columns.astype(np.int32), row_offsets)
            values = np.split(values.astype(np.float32), row_offsets)
            examples.extend(zip(columns, values, shard["label"][chunk].to_pylist()))
        z, curvature = learner.fit(examples, features.n_columns)
        active_columns = np.flatnonzero(z)
        return pa.table(
            {
                "column": active_columns,
                "z": z[active_columns],
                "curvature": curvature[active_columns],
            }
        )

    with ScratchDir(documents.sparkSession, "quality-examples") as scratch:
        labelled_df = documents.select("doc_id", text_or_empty()).join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = Corpus.of(scratch.store(labelled_df))
        merged_state = (
            sample.rows.withColumn("turn", xxhash64("doc_id"))
            .groupBy(pmod("turn", lit(sample.parts_of(_SHARD_BYTES))))
            .applyInArrow(fit_shard, "column long, z double, curvature double")
            .groupBy("column")
            .agg(F.sum("z").alias("z"), F.sum("curvature").alias("curvature"))
            .filter(F.abs("z") > learner.l1)
            .toArrow()
        )
    weights = np.zeros(features.n_columns, np.float32)
    weights[merged_state["column"].to_numpy()] = learner.leader(
        merged_state["z"].to_numpy(), merged_state["curvature"].to_numpy()
    )
    return QualityModel(features, weights)


def _hash_word_shapes(words: WordIndex, word_hashes: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, and whether it repeats the prior word."""
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.offsets] = 0
    shapes = is_repeat[:-1]
    for position in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[words.texts.data[position]]
    return mix64(shapes)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
