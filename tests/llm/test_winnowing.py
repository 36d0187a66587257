import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import lit

from sluiceway.llm.winnowing import (
    BASE,
    MODULUS,
    Winnowing,
    add_fingerprints,
    find_earlier_matches,
    jaccard_similarity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_overlapping_corpus,
    random_words,
    split_words,
)


def winnow(text, k, window):
    digests = (
        xxhash.xxh64_digest(word.encode(), seed=42)
        for word in split_words((text or "").lower())
    )
    word_hashes = [int.from_bytes(digest, signed=True) % MODULUS for digest in digests]
    kgrams = [
        word_hashes[pos : pos + k]
        for pos in range(max(len(word_hashes) - k + 1, 1))
        if word_hashes
    ]
    kgram_hashes = [
        reduce(lambda acc, word_hash: (acc * BASE + word_hash) % MODULUS, kgram)
        for kgram in kgrams
    ]
    windows = [
        range(pos, min(pos + window, len(kgram_hashes)))
        for pos in range(max(len(kgram_hashes) - window + 1, 1))
        if kgram_hashes
    ]
    return [
        (kgram_hashes[pos], pos)
        for pos in sorted(
            {
                min(reversed(positions), key=kgram_hashes.__getitem__)
                for positions in windows
            }
        )
    ]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (3, 6), (5, 12)])
def test_matches_brute_force_without_python_udf_or_shuffle(spark, k, window):
    rows = [
        *make_overlapping_corpus(k),
        *EDGE_CASE_ROWS,
        (1, "Tie tie " * 20),
        (2, " ".join(random_words(random.Random(0), 100_000))),
    ]
    name_collision_df = documents(spark, rows).withColumns(
        {"marks": lit(1), "at": lit(2)}
    )
    fingerprints_df = add_fingerprints(name_collision_df, Winnowing(k, window))
    assert [row.marks for row in fingerprints_df.collect()] == [
        winnow(text, k, window) for _, text in rows
    ]
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng, winnowing = random.Random(0), Winnowing()
    source = [f"s{i}" for i in range(300)]
    starts = {doc_id: rng.randrange(280) for doc_id in range(1, 60)}
    length = winnowing.guarantee
    overlapping_rows = [
        (doc_id, " ".join([f"own{doc_id}"] * doc_id + source[start : start + length]))
        for doc_id, start in starts.items()
    ]
    rows = [
        (0, " ".join(source)),
        *overlapping_rows,
        (99, "s1 s2 apart s3 s4"),
        (None, " ".join(source)),
    ]
    matches = (
        find_earlier_matches(add_fingerprints(documents(spark, rows), winnowing))
        .filter("source_id = 0")
        .collect()
    )
    assert {
        (row.doc_id, row.source_position - row.position + row.doc_id) for row in matches
    } == set(starts.items())


def test_jaccard_similarity(spark):
    texts = [("a b c", "b c d"), ("", None), ("a", ""), ("A  b", "a\nb")]
    pairs_df = spark.createDataFrame(texts, "one string, two string")
    fingerprints_df = pairs_df.select(
        *(Winnowing(1, 1).marks(name).alias(name) for name in pairs_df.columns)
    )
    assert [
        row[0]
        for row in fingerprints_df.select(jaccard_similarity("one", "two")).collect()
    ] == [0.5, 1.0, 0.0, 1.0]


def test_empty_table(spark):
    assert find_earlier_matches(add_fingerprints(documents(spark, []))).collect() == []
