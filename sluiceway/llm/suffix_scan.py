"""Executor-side routines for the suffix index: sample suffixes and scan sorted suffixes for long matches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import find_equal_runs, run_indices, ranges
from sluiceway.llm.text import (
    MinimizerSegments,
    TextBuffer,
    sliding_uint64_view,
    rolling_hashes,
    split_batches,
)

_SAMPLE_BATCH_BYTES = 48 << 10
_SCAN_BATCH_ROWS = 4096
_MAX_COMPARED_WINDOWS = 1 << 20


@dataclass(frozen=True)
class SuffixSampler:
    """Samples one suffix per ``window``-byte window using minimizers, so identical windows select the same offset.

    A suffix's first ``seed`` bytes fall inside every window that selected it. Its context is the union of those
    windows: ``back`` bytes before the suffix and ``ahead`` bytes from its start.
    """

    window: int

    def __post_init__(self):
        if self.window < 8:
            raise ValueError("a match needs at least 8 bytes")

    @property
    def seed(self) -> int:
        return 8 * max(1, self.window // 48)

    def places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position, seed hash and context hash of each sampled suffix."""
        for batch in split_batches(batches):
            texts = TextBuffer.of(batch["text"])
            chunk_samples = [
                self._sample(texts, chunk_start)
                for chunk_start in range(0, len(texts.data), _SAMPLE_BATCH_BYTES)
            ]
            text_idx, start, length, position, seed = map(
                np.concatenate, zip(*chunk_samples)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "position": position - texts.starts[text_idx],
                    "back": (position - start).astype(np.int32),
                    "ahead": (start + length - position).astype(np.int32),
                    "seed": seed.view(np.int64),
                    "context": texts.hashes(start, length).view(np.int64),
                }
            )

    def _sample(self, texts: TextBuffer, chunk_start: int) -> tuple[np.ndarray, ...]:
        """Sample the windows that start in one chunk of the buffer. Chunking bounds memory for any text length."""
        data = texts.data[
            chunk_start : chunk_start + _SAMPLE_BATCH_BYTES + self.window - 1
        ]
        seeds = rolling_hashes(sliding_uint64_view(data).copy(), self.seed // 8, step=8)
        starts, ends = (
            np.clip(bounds - chunk_start, 0, len(data))
            for bounds in (texts.starts, texts.ends)
        )
        segments = MinimizerSegments.of(seeds, self.seed, self.window, starts, ends)
        length = segments.n_windows + self.window - 1
        return (
            segments.text,
            chunk_start + segments.start,
            length,
            chunk_start + segments.anchor,
            seeds[segments.anchor],
        )


def scan(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted suffixes and yield the match extent (``back``, ``ahead``) of each one with a duplicate window."""
    for batch in _rebatch_by_seed(batches):
        back, ahead = _reach(batch, window)
        matched = np.flatnonzero(back >= 0)
        columns = [
            batch["seed"].take(matched),
            batch["context"].take(matched),
            back[matched],
            ahead[matched],
        ]
        yield pa.record_batch(columns, ["seed", "context", "back", "ahead"])


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that consecutive rows with the same seed are never split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in (
        source[offset : offset + _SCAN_BATCH_ROWS]
        for source in batches
        for offset in range(0, len(source), _SCAN_BATCH_ROWS)
    ):
        last_seed_start = int(find_equal_runs(batch["seed"].to_numpy())[0][-1])
        if last_seed_start:
            yield pa.concat_batches([*pending, batch[:last_seed_start]])
            pending = []
        pending.append(batch[last_seed_start:])
    if pending:
        yield pa.concat_batches(pending)


def _reach(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the backward and forward extent of the duplicate windows around each suffix, or -1 if there are none."""
    is_duplicate = batch["copies"].to_numpy() > 1
    back = np.where(
        is_duplicate, pc.binary_length(batch["lead"]).to_numpy(), -1
    ).astype(np.int32)
    ahead = np.where(
        is_duplicate, pc.binary_length(batch["suffix"]).to_numpy(), -1
    ).astype(np.int32)

    starts, sizes = find_equal_runs(batch["seed"].to_numpy())
    has_new = np.logical_or.reduceat(
        batch["is_new"].to_numpy(zero_copy_only=False), starts
    )
    candidates = np.flatnonzero(np.repeat((sizes > 1) & has_new, sizes))
    if len(candidates):
        for matched, offset in _find_duplicate_windows(
            batch["suffix"].take(candidates), batch["lead"].take(candidates), window
        ):
            np.maximum.at(back, candidates[matched], offset)
            np.maximum.at(ahead, candidates[matched], window - offset)
    return back, ahead


def _find_duplicate_windows(
    suffixes: pa.Array, left_contexts: pa.Array, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffix indices and offsets where the window starting ``offset`` bytes before the suffix is duplicated.

    Two such windows are equal if their suffixes share the first ``window - offset`` bytes and their left contexts
    share the last ``offset`` bytes. Each condition holds within runs of a sorted order, delimited by the longest
    common prefix (LCP) lengths of adjacent entries.
    """
    reversed_left = pa.array(
        [context[::-1] for context in left_contexts.to_pylist()], pa.binary()
    )
    left_order = pc.sort_indices(reversed_left).to_numpy().astype(np.int64)
    left_rank = np.argsort(left_order)
    suffix_lcp = _compute_lcp_array(suffixes, window)
    left_lcp = _compute_lcp_array(reversed_left.take(left_order), window)
    min_offsets = window - np.maximum(suffix_lcp[:-1], suffix_lcp[1:])
    max_offsets = np.maximum(left_lcp[:-1], left_lcp[1:])[left_rank]

    step = max(1, _MAX_COMPARED_WINDOWS // len(suffixes))
    for first_offset in range(int(min_offsets.min()), int(max_offsets.max()) + 1, step):
        offsets = np.arange(
            first_offset, min(first_offset + step, window), dtype=np.int32
        )[:, None]
        lower_bounds = np.maximum(min_offsets, first_offset)
        counts = np.maximum(np.minimum(max_offsets, offsets[-1]) + 1 - lower_bounds, 0)
        row = run_indices(counts)
        offset = ranges(lower_bounds, counts)
        # Run ids are unique across offsets, so a single sort handles all of them.
        suffix_run_ids = np.cumsum(suffix_lcp < window - offsets, dtype=np.int32)
        left_run_ids = np.cumsum(left_lcp < offsets, dtype=np.int32)
        base_idx = (offset - first_offset) * len(suffix_lcp)
        keys = (
            suffix_run_ids[base_idx + row].astype(np.int64) << 32
            | left_run_ids[base_idx + left_rank[row]]
        )
        order = np.argsort(keys)
        _, sizes = find_equal_runs(keys[order])
        duplicate_idx = order[np.repeat(sizes > 1, sizes)]
        yield row[duplicate_idx], offset[duplicate_idx].astype(np.int32)


def _compute_lcp_array(strings: pa.Array, max_length: int) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent strings, padded with a 0 at both ends."""
    lengths = pc.binary_length(strings).to_numpy()
    padded = (
        np.array(strings.to_pylist(), f"S{max_length + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return np.pad(
        np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        ).astype(np.int32),
        1,
    )
