import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.components import connected_components
from sluiceway.llm.jaccard import jaccard_components
from sluiceway.llm.prefixes import PrefixScheme
from sluiceway.llm.queries import jaccard_groups
from sluiceway.llm.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    apply_word_edits,
    make_overlapping_corpus,
    random_words,
    expected_corpus_texts,
    split_words,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def is_similar(left, right, threshold):
    min_size, max_size = sorted((len(left), len(right)))
    return min_size >= threshold * max_size > 0 and len(
        left & right
    ) >= threshold * len(left | right)


def brute_force_clusters(texts, n, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[pos : pos + n])
            for pos in range(max(len(words) - n + 1, 1))
            if words
        }
    edges = [
        pair
        for pair in itertools.combinations(shingles, 2)
        if is_similar(shingles[pair[0]], shingles[pair[1]], threshold)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in reference_components(shingles, edges).items()
    )


@pytest.mark.parametrize(
    ("n", "threshold", "rare_count"), [(3, "0.9", 32), (2, "0.8", 2), (1, "0.5", 0)]
)
def test_matches_brute_force(spark, n, threshold, rare_count):
    rng = random.Random(n)
    original = random_words(rng, 120, 10**4)
    long_doc = random_words(rng, 40_000, 10**6)
    edit_chain = itertools.accumulate(
        range(30),
        lambda words, _: apply_word_edits(rng, words, 2),
        initial=random_words(rng, 150, 10**4),
    )
    near_duplicates = [
        apply_word_edits(rng, original, rng.randrange(1, 8)) for _ in range(150)
    ]
    extra_docs = [
        long_doc,
        apply_word_edits(rng, long_doc, 9),
        ["Hi"],
        ["hI"],
        ["É"],
        ["é"],
        ["hi", "hi"],
    ]
    rows = [
        *make_overlapping_corpus(n, 100),
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, [*edit_chain, *near_duplicates, *extra_docs]), 2000),
    ]
    name_collision_df = documents(spark, rows).withColumns(
        {"size": lit(0), "component_id": lit("x")}
    )
    result_df = jaccard_components(name_collision_df, n, float(threshold), rare_count)
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(
        expected_corpus_texts(rows), n, Fraction(threshold)
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_sets_at_threshold_share_signature_within_size_bound(threshold):
    rng = random.Random(threshold)
    scheme = PrefixScheme(Fraction(threshold), pair_level=0, triple_level=1)
    for _ in range(600):
        levels = rng.choice([[0], [1], [2], [1, 2], [0, 1, 2]])
        union = sorted(
            rng.choice(levels) << 56 | rng.getrandbits(56)
            for _ in range(int(400 ** rng.random()))
        )
        n_unshared = int(len(union) * (1 - scheme.threshold))
        # The worst case for prefix filtering is when the unshared tokens sort first.
        unshared = rng.choice([union[:n_unshared], rng.sample(union, n_unshared)])
        split_ratio = rng.choice([0, 0.5, 1])
        only_in_second = {token for token in unshared if rng.random() < split_ratio}
        sets = [
            sorted(set(union) - only_in_second),
            sorted(set(union) - (set(unshared) - only_in_second)),
        ]
        signatures = scheme.sign(
            np.array(sets[0] + sets[1], np.uint64),
            np.array([len(sets[0]), len(sets[1])]),
        )
        candidates_by_signature = defaultdict(set)
        for set_idx, signature, max_match_size in zip(*signatures):
            if max_match_size >= len(sets[1 - set_idx]):
                candidates_by_signature[signature].add(set_idx)
        assert {0, 1} in candidates_by_signature.values()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
    ]
    with ScratchDir(spark, "test") as scratch:
        result = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, result)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_job_on_sample_data(spark, samples, sample_texts):
    assert sorted(
        map(tuple, jaccard_groups(spark, samples).collect())
    ) == brute_force_clusters(sample_texts, 3, Fraction(9, 10))
