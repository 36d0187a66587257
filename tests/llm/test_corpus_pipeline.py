import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def clean(samples, sample_texts):
    """Return a factory that generates a clean document from the words of high-quality samples."""
    labels = pq.read_table(f"{samples}/labels.parquet").to_pylist()
    words = [
        word
        for row in labels
        if row["quality"]
        for word in sample_texts[row["doc_id"]].split()
    ]
    return lambda seed: " ".join(random.Random(seed).sample(words, 200))


def test_each_stage_takes_effect_and_preserves_schema(spark, samples, clean, tmp_path):
    benchmark_item = pq.read_table(f"{samples}/benchmark.parquet")["text"][0].as_py()
    passage = " ".join(clean(1).split()[20:90])
    texts = [
        clean(1),
        clean(2).upper().replace(" ", "!! "),
        f"{clean(1)} again",
        f"{clean(3)} {passage} {clean(4)}",
        passage,
        f"{clean(5)} {benchmark_item} {clean(6)}",
        clean(7),
    ]
    extra_columns = {"n_chars": length("text").cast("long")} | dict.fromkeys(
        ["score", "row", "n_words", "a.b"], lit(1)
    )
    docs_df = documents(spark, list(enumerate(texts))).withColumns(extra_columns)
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_input = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        stage(spark, docs_df, samples).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert doc_ids_by_stage == [
        {0, 2, 3, 4, 5, 6},
        {0, 3, 4, 5, 6},
        {0, 3, 5, 6},
        {0, 3, 6},
        {0, 3, 6},
    ]
    expected = {0: texts[0], 3: f"{clean(3)} {clean(4)}", 6: texts[6]}
    assert stage_input == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, samples, name, stage):
    assert stage(spark, documents(spark, []), samples).collect() == []
    output_ids = [
        row.doc_id
        for row in stage(spark, documents(spark, EDGE_CASE_ROWS), samples).collect()
    ]
    input_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    if name == "quality_classifier":
        assert set(output_ids) <= set(input_ids)
    elif name == "benchmark_decontamination":
        assert sorted(output_ids, key=str) == sorted(input_ids, key=str)
    else:
        assert sorted(output_ids) == sorted(set(input_ids) - {None})


def test_pipeline_on_sample_data(spark, samples, sample_texts):
    pieces = corpus_pipeline.run(spark, samples).collect()
    retained_texts = [sample_texts[row.doc_id] for row in pieces if row.piece == 0]
    assert (
        0.6 * len(sample_texts)
        < len(retained_texts)
        == len(set(retained_texts))
        < 0.85 * len(sample_texts)
    )
