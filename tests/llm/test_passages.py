import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.passages import remove_repeated_passages
from sluiceway.llm.queries import repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_overlapping_corpus,
    random_words,
    expected_corpus_texts,
    split_words,
)


def expected_retained_words(texts, window):
    seen, retained_words = set(), {}
    for doc_id, text in texts.items():
        words = split_words(text)
        windows = [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, key in enumerate(windows)
            if key in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(windows)
    return retained_words


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force(spark, window):
    long_text = " ".join(random_words(random.Random(1), 30_000))
    rows = [
        *make_overlapping_corpus(window, 200),
        *EDGE_CASE_ROWS,
        (5000, long_text),
        (5001, f"new {long_text} end"),
    ]
    texts = expected_corpus_texts(rows)
    result = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=8000
    ).collect()
    assert len(result) == len(texts)
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == expected_retained_words(texts, window)
    for row in result:
        words = split_words(texts[row.doc_id])
        removed_positions = {
            pos for span in row.removed for pos in range(span.start, span.end)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == split_words(row.text)
        assert removed_positions or row.text == texts[row.doc_id]


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "x\n\ny a\tb c z\n")])
    name_collision_df = docs_df.withColumns(
        {name: lit(name) for name in ("n_words", "shard", "others", "a.b")}
    )
    row = remove_repeated_passages(name_collision_df, 3).filter("doc_id = 2").first()
    assert (row.text, row.n_words) == ("x\n\ny z\n", 6)
    assert (row.shard, row.others, row["a.b"]) == ("shard", "others", "a.b")


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_on_sample_data(spark, samples, sample_texts):
    expected = set()
    for doc_id, retained_words in expected_retained_words(sample_texts, 50).items():
        n_words = len(split_words(sample_texts[doc_id]))
        expected.add(
            (
                doc_id,
                n_words,
                n_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert set(map(tuple, repeated_passages(spark, samples).collect())) == expected
