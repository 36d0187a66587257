import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.queries import repeated_strings
from sluiceway.llm.suffix_index import SuffixIndex, remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_overlapping_corpus,
    random_words,
    expected_corpus_texts,
)


def brute_force_deduplicate(texts, window):
    """Return the retained bytes and maximal removed spans for each document."""
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[pos : pos + window]) for pos in range(len(data) - window + 1)
        ]
        for doc_id, data in encoded_texts.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in window_hashes.values()
        for window_hash in doc_hashes
    )
    results = {}
    for doc_id, data in encoded_texts.items():
        removed_mask = np.zeros(len(data), bool)
        for pos, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                removed_mask[pos : pos + window] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), list(
            map(tuple, spans.tolist())
        )
    return results


@pytest.mark.parametrize(("window", "crowd"), [(8, 10**6), (40, 2), (110, 10**6)])
def test_matches_brute_force(spark, window, crowd):
    long_text = " ".join(random_words(random.Random(2), 30_000, 10**6))
    extra_rows = enumerate(
        [
            long_text,
            long_text[40_000:70_000],
            "a" * window,
            "b" * (window + 1),
            "\0" * 300,
        ],
        5000,
    )
    rows = [*make_overlapping_corpus(window, 150), *EDGE_CASE_ROWS, *extra_rows]
    name_collision_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("removed", "seed", "others")}
    )
    result = remove_repeated_strings(name_collision_df, window, crowd=crowd).collect()
    expected = brute_force_deduplicate(expected_corpus_texts(rows), window)
    assert len(result) == len(expected)
    assert {
        row.doc_id: (row.kept, list(map(tuple, row.removed))) for row in result
    } == expected
    for row in result:
        assert (row.n_bytes - row.n_removed, row.seed, row.others) == (
            len(row.kept),
            "seed",
            "others",
        )


def test_equal_size_levels_merge_and_persist_across_reopens(spark, out):
    rows = make_overlapping_corpus(3, 50)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, out, window=30)
        index.add(documents(spark, rows[batch::5]))
        level_sizes.append([len(level) for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    repeated_positions = {
        (row.doc_id, pos)
        for row in index.repeated_spans().collect()
        for pos in range(row.start, row.end)
    }
    expected = brute_force_deduplicate(expected_corpus_texts(rows), 30)
    assert repeated_positions == {
        (doc_id, pos)
        for doc_id, (_, spans) in expected.items()
        for span in spans
        for pos in range(*span)
    }


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_job_on_sample_data(spark, samples, sample_texts):
    expected = set()
    for doc_id, (retained_bytes, spans) in brute_force_deduplicate(
        sample_texts, 400
    ).items():
        n_bytes = len(sample_texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert set(map(tuple, repeated_strings(spark, samples).collect())) == expected
