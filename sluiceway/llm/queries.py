"""Predefined jobs that each run one operator on full tables and summarise its output.

Each job takes a session and the folder with the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from sluiceway.llm.decontamination import flag_contamination
from sluiceway.llm.extraction import extract_main_text
from sluiceway.llm.jaccard import jaccard_components
from sluiceway.llm.kneser_ney import train_language_model
from sluiceway.llm.packing import SequenceCapacity, pack_documents
from sluiceway.llm.passages import remove_repeated_passages
from sluiceway.llm.quality import train_quality_model
from sluiceway.llm.suffix_index import remove_repeated_strings
from sluiceway.llm.token_files import read_token_files, write_token_files
from sluiceway.llm.tokens import get_tokenizer_path
from sluiceway.session import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, folder), window=50)
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item, or a long part of one, allowing one edit per ten characters."""
    flagged_df = flag_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicate documents, using a Jaccard threshold of 0.9 on 3-word shingles."""
    return jaccard_components(
        _read_texts(spark, folder), shingle_words=3, threshold=0.9
    )


def token_files(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write token files to ``output_path``, then read back each document's offset, token count and checksum."""
    output_path = output_path or new_work_folder(spark, "token-files")
    write_token_files(
        _read_texts(spark, folder),
        output_path,
        get_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model with one of five folds held out, then score every document."""
    texts = _read_texts(spark, folder)
    is_held_out = _assign_fold(5) == 0
    scored_df = train_quality_model(
        texts, read_table(spark, folder, "labels").filter(~is_held_out)
    ).score(texts)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings, and return counts and a hash of each document's remaining bytes."""
    deduplicated_df = remove_repeated_strings(_read_texts(spark, folder), window=400)
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Train a trigram model with one of seven folds held out, save it to ``output_path``, and score every document."""
    texts = _read_texts(spark, folder).withColumn("held_out", _assign_fold(7) == 2)
    model = train_language_model(
        texts.filter("NOT held_out"),
        output_path or new_work_folder(spark, "language-model"),
        order=3,
    )
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(texts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document piece."""
    packed_df = pack_documents(
        _read_texts(spark, folder),
        get_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
        SequenceCapacity(tokens=1024),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds using the CRC32 of its id."""
    return crc32(col("doc_id").cast("string")) % n_folds
