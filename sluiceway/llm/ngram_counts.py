"""Count n-grams in Spark using compressed packets of pre-aggregated counts.

An n-gram table is a matrix with one row of word ids per position and a final row of counts. Each task aggregates its
input map-side, partitions the counts by shard, and emits one packet per shard. A packet costs a few bytes per n-gram
in the shuffle, several times less than a Spark row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.llm.arrays import (
    combine,
    find_equal_runs,
    run_indices,
    pack_matrix,
    split_by,
    unpack_matrix,
)

PACKET_SCHEMA = "shard long, packet binary"

# Number of n-grams occurring exactly 1, 2, 3 and 4 times, followed by the distinct count and the total count.
STAT_COLUMNS = ("n1", "n2", "n3", "n4", "types", "total")

_MAX_BUFFERED_NGRAMS = 1 << 20


def hash_ngrams(ids: Iterable[np.ndarray], salt: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram from rows of word ids. Different salts give independent hashes."""
    return reduce(
        combine, (row.astype(np.uint64) for row in ids), np.full(1, salt + 1, np.uint64)
    )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard using its low bits, so the high bits stay uniformly distributed within a shard."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(n_shards) >> 32).view(np.int64)


def _group_ngrams(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort n-grams by word ids, and the start and length of each run of equal n-grams."""
    keys = np.zeros(ids.shape[1], np.uint64)
    used_bits = 0
    for row in ids:
        bits = int(row.max(initial=0)).bit_length()
        if used_bits + bits > 64:
            keys, used_bits = (
                np.unique(keys, return_inverse=True)[1].view(np.uint64),
                len(keys).bit_length(),
            )
        keys = keys << bits | row
        used_bits = used_bits + bits
    order = np.argsort(keys)
    return order, *find_equal_runs(keys[order])


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map each input n-gram to one of them."""
    order, starts, lengths = _group_ngrams(ids)
    inverse = np.empty_like(order)
    inverse[order] = run_indices(lengths)
    return ids.take(order[starts], axis=1), inverse


def sum_counts(tables: list[np.ndarray]) -> np.ndarray:
    """Merge tables into one sorted by word ids, summing the counts for each n-gram."""
    table = np.concatenate(tables, axis=1)
    order, starts, _ = _group_ngrams(table[:-1])
    counts = np.add.reduceat(table[-1][order], starts, dtype=np.uint64)
    table = table.take(order[starts], axis=1)
    table = table.astype(
        np.promote_types(table.dtype, np.min_scalar_type(counts.max(initial=0))),
        copy=False,
    )
    table[-1] = counts
    return table


def buffer_counts(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer tables and yield their aggregated counts whenever the buffer fills or the input ends."""
    pending, size = [], 0
    for table in tables:
        pending.append(table)
        size += table.shape[1]
        if size >= _MAX_BUFFERED_NGRAMS:
            yield sum_counts(pending)
            pending, size = [], 0
    if size:
        yield sum_counts(pending)


def partition_by_shard(table: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize ``table`` into one packet per non-empty shard."""
    partitions = split_by(shards)
    packets = [pack_matrix(table.take(columns, axis=1)) for _, columns in partitions]
    return pa.record_batch(
        {"shard": [shard for shard, _ in partitions], "packet": packets}
    )


def merge_packets(packets: DataFrame) -> DataFrame:
    """Merge packets into one per shard and compute its ``STAT_COLUMNS``.

    Merging is incremental, so task memory scales with a shard's distinct n-grams rather than with all its packets.
    """

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        size = 0
        limit = 2 * _MAX_BUFFERED_NGRAMS
        for packet in (packet for batch in batches for packet in batch["packet"]):
            pending.append(unpack_matrix(packet.as_py()))
            size += pending[-1].shape[1]
            if size > limit:
                pending = [sum_counts(pending)]
                size = pending[0].shape[1]
                limit = size + max(size // 2, _MAX_BUFFERED_NGRAMS)
        table = sum_counts(pending)
        counts = table[-1]
        stat_values = [
            *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4)),
            len(counts),
            counts.sum(dtype=np.int64),
        ]
        statistics = {
            name: [int(value)] for name, value in zip(STAT_COLUMNS, stat_values)
        }
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "packet": [pack_matrix(table)], **statistics}
        )

    return packets.groupBy("shard").applyInArrow(
        merge_shard,
        ", ".join([PACKET_SCHEMA, *(f"{name} long" for name in STAT_COLUMNS)]),
    )


def unpack_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Deserialize each packet and yield ``(shard, table)``."""
    for batch in batches:
        for shard, packet in zip(batch["shard"].to_pylist(), batch["packet"]):
            yield shard, unpack_matrix(packet.as_py())
