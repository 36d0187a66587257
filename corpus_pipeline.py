"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from sluiceway.functions.sql import quote
from sluiceway.llm.corpus import Corpus
from sluiceway.llm.decontamination import flag_contamination
from sluiceway.llm.jaccard import jaccard_components
from sluiceway.llm.packing import SequenceCapacity, pack_documents
from sluiceway.llm.passages import remove_repeated_passages
from sluiceway.llm.quality import train_quality_model
from sluiceway.llm.queries import (
    EOS_TOKEN_ID,
    MIN_QUALITY_SCORE,
    TOKENIZER_FILE,
    read_table,
)
from sluiceway.llm.scratch import checkpoint_table
from sluiceway.llm.tokens import get_tokenizer_path
from sluiceway.operators.relations import broadcast_if_small


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored on its own text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(_wrap_rows(docs))
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are connected when their five-word shingles have a Jaccard similarity of at least 0.8. Documents with null
    text or no words belong to no component and are kept. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    """
    components = jaccard_components(docs, shingle_words=5, threshold=0.8)
    duplicate_ids = broadcast_if_small(
        checkpoint_table(
            components.filter("doc_id != component_id").select("doc_id"),
            "near-duplicates",
        )
    )
    return (
        Corpus.of(docs)
        .rows.join(duplicate_ids, "doc_id", "anti")
        .select(*map(quote, docs.columns))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words are kept, with null text replaced by an
    empty string. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    """
    metadata = struct(*(quote(name) for name in docs.columns if name != "text"))
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("row")), window=50
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = [
        updated_columns.get(name, col("row").getField(name)).alias(name)
        for name in docs.columns
    ]
    return cleaned.filter("n_removed = 0 OR n_removed < n_words").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Rows with null or empty text are kept."""
    flagged = flag_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 1,024 tokens.

    Null or empty text produces only the EOS token. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    """
    return pack_documents(
        docs,
        get_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
        SequenceCapacity(tokens=1024),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a struct, to avoid name collisions with an operator's columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
