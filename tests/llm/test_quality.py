import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.quality import FtrlParams, train_quality_model
from sluiceway.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    params = FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=0.1, epochs=1)
    examples = [
        (rng.permutation(6)[:3], rng.random(3), int(rng.integers(2))) for _ in range(50)
    ]
    z, n = [0.0] * 6, [0.0] * 6
    for indices, values, label in examples:
        thresholded_z = [math.copysign(max(abs(z_i) - params.l1, 0), z_i) for z_i in z]
        weights = [
            -z_i / ((params.beta + math.sqrt(n_i)) / params.alpha + params.l2)
            for z_i, n_i in zip(thresholded_z, n)
        ]
        predicted = 1 / (
            1 + math.exp(-sum(weights[i] * value for i, value in zip(indices, values)))
        )
        for i, value in zip(indices, values):
            gradient = (predicted - label) * value
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / params.alpha
                * weights[i]
            )
            n[i] += gradient**2
    assert params.fit(examples, 6)[0] == pytest.approx(z)


def test_learns_word_order_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    phrases = ["now buy", "buy now"]
    rows = [
        (
            i,
            " ".join(
                [*random_words(rng, 3, 5), phrases[i % 2], *random_words(rng, 3, 5)]
            ),
        )
        for i in range(400)
    ]
    labels = [
        *((i, i % 2) for i in range(300)),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (10**9, 0),
        (-7, 0),
    ]
    model = train_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    eval_rows = [*rows[300:], *EDGE_CASE_ROWS, (-1, "long " * 300_000)]
    scored = model.score(
        documents(spark, eval_rows).withColumn("score", lit("x"))
    ).collect()
    assert [row[:2] for row in scored] == eval_rows
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored[:100])
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (-7, -6, -5)}) == 1


def test_empty_tables(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row.score for row in model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    } == {0.5}
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_data(spark, samples, sample_texts):
    scored = {row.doc_id: row for row in quality_scores(spark, samples).collect()}
    assert {doc_id: row.held_out for doc_id, row in scored.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in sample_texts
    }
    labels = [
        row
        for row in pq.read_table(f"{samples}/labels.parquet").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.8)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)
