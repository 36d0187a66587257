"""Store a corpus as binary files of frequency-ranked token ids, using byte-aligned variable-length encoding.

A folder contains ``ranks.u32``, the token ids in descending order of frequency, and ``<start>.tok`` files, whose
names sort in ascending ``doc_id`` order. Each token file has the following little-endian layout:

====================  ==========================================================================================
header                magic, document count, token count, total tokens in all preceding files (8 bytes each)
ids, lengths          8 bytes per document each
control bytes         two bits per token, starting at the lowest bits: the byte length of its rank minus one
data bytes            each token's rank in one to four bytes
====================  ==========================================================================================

Separate control and data streams (Lemire, Kurz and Rupp, "Stream VByte", 2018) let a table lookup decode a whole file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sluiceway.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    pack_matrix,
    unpack_matrix,
)
from sluiceway.llm.corpus import Corpus, prepare
from sluiceway.llm.scratch import ScratchDir
from sluiceway.llm.text import split_batches
from sluiceway.llm.tokens import ID_TYPE, SharedTokenizer
from sluiceway.storage import Storage, write_in_task

_MAGIC = b"RANKVB01"
_HEADER = "<8sQQQ"
_RANKS_FILE = "ranks.u32"
_ENCODE_BATCH_BYTES = 2 << 20

# Lookup tables: the byte lengths of the four values in each control byte, and the bit mask for each byte length.
_LENGTHS = np.array(
    [[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)],
    np.uint8,
)
_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], ID_TYPE)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = 2 << 20,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids to a new or empty ``folder``.

    A new file starts once the current one reaches ``file_tokens``; documents are never split across files. Frequency
    ties are broken by token id. A null or empty text yields only the EOS id, and empty input produces no token files.
    Document ids follow ``Corpus.of``, and other columns are ignored. Task retries are idempotent, and the rank table
    is written last, so its presence marks the folder as complete.
    """
    corpus = Corpus.of(documents)
    spark = corpus.spark
    storage = Storage(spark, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = SharedTokenizer(spark, tokenizer_path, eos_id)
    sorted_texts = corpus.decodable_texts.repartitionByRange(
        "doc_id"
    ).sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(
        partial(_encode_blocks, tokenizer, file_tokens),
        "first_doc_id long, n_tokens long, doc_ids binary, lengths binary, ids binary",
    )
    with ScratchDir(spark, "token-blocks") as scratch:
        blocks = scratch.store(blocks.withColumn("part", spark_partition_id()))
        # Safe to collect: at most one row per vocabulary id, regardless of corpus size.
        counts = (
            blocks.select("ids")
            .mapInArrow(_count_token_ids, "id long, n long")
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
        )
        ranked = (
            counts.toArrow()
            .sort_by([("n", "descending"), ("id", "ascending")])["id"]
            .to_numpy()
            .astype(ID_TYPE)
        )
        write = partial(
            _write_files,
            storage.qualified(folder),
            spark.sparkContext.broadcast(ranked),
        )
        blocks_with_offsets = blocks.join(
            scratch.store(_compute_block_offsets(blocks)), "first_doc_id"
        )
        blocks_with_offsets.mapInArrow(write, "n_bytes long").write.format("noop").mode(
            "append"
        ).save()
    storage.write_bytes(f"{folder}/{_RANKS_FILE}", ranked.tobytes())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    Columns: ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``).
    """
    ranked = np.frombuffer(
        Storage(prepare(spark), folder).read_bytes(f"{folder}/{_RANKS_FILE}"), ID_TYPE
    )
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
    )
    read = partial(_read_files, spark.sparkContext.broadcast(ranked))
    return files.select("content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    values = np.ascontiguousarray(values, ID_TYPE)
    byte_mask = np.ones((len(values), 4), bool)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte in (1, 2, 3):
        byte_mask[:, byte] = needs_byte = values > _MASKS[byte]
        codes[: len(values)] += needs_byte
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8).compress(byte_mask.ravel()).tobytes(),
    )


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode_values``."""
    lengths = _LENGTHS.take(np.frombuffer(control, np.uint8), axis=0).ravel()[:count]
    uint32_at_offset = np.ndarray((len(data),), ID_TYPE, data + bytes(4), strides=(1,))
    return uint32_at_offset[lengths_to_offsets(lengths)[:-1]] & _MASKS[lengths]


def _encode_blocks(
    tokenizer: SharedTokenizer, file_tokens: int, batches: Iterator[pa.RecordBatch]
):
    """Tokenize documents sorted by id and group them into one row per output file."""
    doc_ids, token_arrays, n_tokens = [], [], 0

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "first_doc_id": doc_ids[:1],
                "n_tokens": [n_tokens],
                "doc_ids": [np.array(doc_ids, "<i8").tobytes()],
                "lengths": [
                    np.array(
                        [len(doc_tokens) for doc_tokens in token_arrays], "<i8"
                    ).tobytes()
                ],
                "ids": [pack_matrix(np.concatenate(token_arrays)[None])],
            }
        )

    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        ids, counts = tokenizer.encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts))
        ):
            doc_ids.append(doc_id)
            token_arrays.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= file_tokens:
                yield build_block()
                doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield build_block()


def _count_token_ids(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for packed in batch["ids"]:
            counts = np.bincount(unpack_matrix(packed.as_py())[0])
            ids = np.flatnonzero(counts)
            yield pa.record_batch({"id": ids, "n": counts[ids]})


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's global token offset: its partition's offset plus a running sum within the partition."""
    sizes = blocks.select("part", "first_doc_id", "n_tokens")
    totals = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("before"),
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("first_doc_id")
    ) - col("n_tokens")
    return sizes.join(partition_offsets, "part").select(
        "first_doc_id", (col("before") + local_offset).alias("start")
    )


def _write_files(folder: str, ranked: Broadcast, batches: Iterator[pa.RecordBatch]):
    id_to_rank = np.zeros(int(ranked.value.max(initial=0)) + 1, ID_TYPE)
    id_to_rank[ranked.value] = np.arange(len(ranked.value))
    for batch in batches:
        for block in batch.to_pylist():
            header = struct.pack(
                _HEADER,
                _MAGIC,
                len(block["doc_ids"]) // 8,
                block["n_tokens"],
                block["start"],
            )
            streams = encode_values(id_to_rank[unpack_matrix(block["ids"])[0]])
            content = b"".join([header, block["doc_ids"], block["lengths"], *streams])
            write_in_task(f"{folder}/{block['start']:020d}.tok", content)
            yield pa.record_batch({"n_bytes": [len(content)]})


def _read_files(ranked: Broadcast, batches: Iterator[pa.RecordBatch]):
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        magic, n_documents, n_tokens, start = struct.unpack_from(_HEADER, content)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = np.frombuffer(content, "<i8", 2 * n_documents, struct.calcsize(_HEADER))
        doc_ids, lengths = index.reshape(2, n_documents)
        control_offset = struct.calcsize(_HEADER) + index.nbytes
        data_offset = control_offset + -(-n_tokens // 4)
        ids = ranked.value[
            decode_values(
                content[control_offset:data_offset], content[data_offset:], n_tokens
            )
        ]
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": binary_array(ids, offsets),
            }
        )
