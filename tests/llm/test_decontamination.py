import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sluiceway.llm.decontamination import (
    EditBudget,
    ProbeIndex,
    benchmark_matches,
    flag_contamination,
)
from sluiceway.llm.queries import benchmark_contamination
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words

ITEM_SCHEMA = "item_id long, text string"

# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Ærø, and in which year was its first bridge built?"


def substring_edit_distance(probe, text):
    """Return the minimum edit distance between the probe and any substring of the text."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    distances = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(probe, 1):
        distances = np.append(
            prefix_length,
            np.minimum(distances[:-1] + (code_points != ord(char)), distances[1:] + 1),
        )
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return int(distances.min())


def apply_char_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def test_probe_index_finds_all_matches_within_edit_budget():
    rng = random.Random(5)
    budget = EditBudget(probe_chars=60)
    items = [
        " ".join(random_words(rng, n_words, 40))
        for n_words in (2, 8, 9, 12, 20, 25, 60)
    ] + ["ab" * 30]
    texts = ["ab" * 40_000, ""]
    for item in items * 15:
        edited_item = apply_char_edits(rng, item, rng.randrange(len(item) // 5 + 1))
        text = " ".join(
            [
                *random_words(rng, rng.choice([0, 30]), 40),
                edited_item,
                *random_words(rng, rng.choice([0, 30]), 40),
            ]
        )
        texts.append(" ".join(text.split()))
    # An item split across two adjacent texts must not match.
    texts += [items[4][:35], items[4][35:]]
    expected = {}
    for text_idx, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for start, length in budget.probes(len(item)):
                if (
                    edits := substring_edit_distance(item[start : start + length], text)
                ) <= budget.edits(np.array(length)):
                    expected[text_idx, item_id] = min(
                        expected.get((text_idx, item_id), 1), edits / length
                    )
    index = ProbeIndex(pa.table({"item_id": range(len(items)), "text": items}), budget)
    matches = zip(*index.best_matches(pa.array(texts)))
    assert {
        (text_idx, item_id): edits / length
        for text_idx, item_id, _, length, edits in matches
    } == expected
    assert 40 < len(expected) < 110


def test_normalizes_case_and_whitespace_and_handles_edge_cases(spark):
    filler = "nothing  to see " * 40_000
    contaminated_text = f"{filler}{QUESTION.upper().replace(' ', '  ')}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{contaminated_text} and on"),
        (2, QUESTION.replace("old", "new")),
        (3, QUESTION[:50]),
        (4, filler),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, f" {QUESTION}\n"),
        (2, None),
        (3, ""),
        (4, "the"),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    matches = benchmark_matches(
        documents(spark, rows), benchmark_df, block_chars=100
    ).collect()
    question_length = len(QUESTION)
    assert len(matches) == 4
    for item_id in (1, None):
        assert {
            (1, item_id, len(contaminated_text), question_length, 0),
            (2, item_id, question_length, question_length, 3),
        } <= set(matches)

    name_collision_df = documents(spark, rows).withColumns(
        {"contaminated": lit("x"), "found": lit("y")}
    )
    flagged = flag_contamination(name_collision_df, benchmark_df).collect()
    assert [row.found for row in flagged] == ["y"] * len(rows)
    assert {row.doc_id for row in flagged if row.contaminated} == {1, 2}


def test_empty_tables(spark):
    assert (
        benchmark_matches(
            documents(spark, EDGE_CASE_ROWS), spark.createDataFrame([], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        flag_contamination(
            documents(spark, []), spark.createDataFrame([(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_on_sample_data(spark, samples, sample_texts):
    benchmark = pq.read_table(f"{samples}/benchmark.parquet")
    items = [" ".join(text.lower().split()) for text in benchmark["text"].to_pylist()]
    normalized_texts = {
        doc_id: " ".join(text.lower().split()) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    assert dict(benchmark_contamination(spark, samples).collect()) == expected
