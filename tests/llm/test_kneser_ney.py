import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.hash_arrays import HashArray, write_hash_array
from sluiceway.llm.kneser_ney import (
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from sluiceway.llm.ngram_counts import distinct, sum_counts
from sluiceway.llm.queries import language_model_scores
from tests.expected import assert_same_rows, collect_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    make_overlapping_corpus,
    random_words,
    split_words,
)

START, END = " start", " end"


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), END]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize_text(text)
    return [tuple(padded[pos : pos + order]) for pos in range(len(padded) - order + 1)]


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.n_words = len({ngram[-1] for ngram in counts})
        self.kept = {}
        self.freed = defaultdict(float)
        self.total = Counter()
        for _ in range(order):
            counts_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            discounts = estimate_discounts(*(counts_of_counts[n] for n in (1, 2, 3, 4)))
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.n_words + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_matches_reference_model(spark, out, order):
    training_rows = [
        *make_overlapping_corpus(order),
        *EDGE_CASE_ROWS,
        (1, " ".join(random_words(random.Random(0), 20_000, 5000))),
    ]
    reference = ReferenceModel([text for _, text in training_rows], order)
    words = {ngram[0] for ngram in reference.kept if len(ngram) == 1} | {"unknown"}
    assert sum(
        reference.probability((START, "w1", word)[-order:]) for word in words
    ) == pytest.approx(1)

    model = train_language_model(
        documents(spark, training_rows), out, order, shard_bytes=6000
    )
    assert LanguageModel.load(spark, out) == model
    rows = [*training_rows, *make_overlapping_corpus(99, 20), (2, "W1 unheard-of w2")]
    scored = model.score(
        documents(spark, rows).withColumns({"score": lit("x"), "n_known": lit("y")})
    ).collect()
    assert [row[:2] for row in scored] == rows
    for row in scored:
        ngrams = extract_ngrams(row.text, order)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[-1] in words for ngram in ngrams),
        )
        expected = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(expected, abs=1.3e-4 * order * len(ngrams))


def test_shuffle_fallback_matches_memory_mapped_scores(spark, out):
    model = train_language_model(
        documents(spark, make_overlapping_corpus(1, 20)), out, shard_bytes=100
    )
    docs_df = documents(
        spark, [*make_overlapping_corpus(1, 30), *EDGE_CASE_ROWS]
    ).withColumn("digest", lit("x"))
    assert_same_rows(
        collect_rows(model.score(docs_df, max_mapped_files=0)),
        collect_rows(model.score(docs_df)),
    )


def test_shuffled_lookups_across_shard_groups_handle_duplicates_and_long_text(
    spark, out, many_partitions
):
    long_text = " ".join(random_words(random.Random(2), 30_000, 5000))
    model = train_language_model(
        documents(spark, [(0, long_text[::2]), *make_overlapping_corpus(2)]),
        out,
        shard_bytes=6000,
    )
    duplicates = [(doc_id, "w1 w2 w1 w3") for doc_id in range(1000, 1300)]
    docs_df = documents(
        spark, [(0, long_text), *duplicates, *make_overlapping_corpus(2)]
    ).withColumn("block", lit("x"))
    assert sorted(model.score(docs_df, max_mapped_files=4).collect()) == sorted(
        model.score(docs_df).collect()
    )
    assert model.score(documents(spark, []), max_mapped_files=4).collect() == []


def test_distinct_ngrams_and_inverse_indices_reconstruct_input():
    ngrams = np.random.default_rng(0).choice(
        np.array([0, 7, 2**40], np.uint64), (3, 200)
    )
    unique_ngrams, inverse_indices = distinct(ngrams)
    assert unique_ngrams.tolist() == np.unique(ngrams, axis=1).tolist()
    assert unique_ngrams[:, inverse_indices].tolist() == ngrams.tolist()


def test_estimate_discounts():
    assert estimate_discounts(60, 20, 10, 5) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_sum_counts_avoids_integer_overflow():
    table = np.array([[9, 3, 9], [200, 1, 200]], np.uint8)
    assert sum_counts([table, table]).tolist() == [[3, 9], [2, 800]]


def test_hash_array_lookup_matches_searchsorted(tmp_path):
    rng = np.random.default_rng(0)
    keys = np.sort(
        np.append(
            rng.integers(0, 2**64, 5000, np.uint64), np.arange(100, dtype=np.uint64)
        )
    )
    lookup_keys = np.append(keys, rng.integers(0, 2**64, 5000, np.uint64))
    write_hash_array(f"{tmp_path}/keys", keys)
    assert (
        HashArray(f"{tmp_path}/keys").find(lookup_keys).tolist()
        == np.searchsorted(keys, lookup_keys).tolist()
    )


def test_empty_table(spark, out):
    model = train_language_model(documents(spark, []), out)
    assert {
        (row.n_known, row.score)
        for row in model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    } == {(0, 0.0)}
    assert model.score(documents(spark, [])).collect() == []


def test_job_on_sample_data(spark, samples, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in sample_texts.items()
        if doc_id not in held_out_ids
        for token in tokenize_text(text)
    )
    scored = language_model_scores(spark, samples).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in scored) == list(sample_texts)
    for row in scored:
        token_counts = [
            counts[token] for token in tokenize_text(sample_texts[row.doc_id])
        ]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
