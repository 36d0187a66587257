"""Vectorised text processing on flat arrays of bytes, words and hashes, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sluiceway.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    find_equal_runs,
    lengths_to_offsets,
)

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 512 << 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 48


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into consecutive slices of about ``target_bytes`` bytes, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, lengths = find_equal_runs(
        lengths_to_offsets(sizes + 1)[:-1] // target_bytes
    )
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``target_bytes`` bytes of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slices(batch["text"], target_bytes)
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + 8]`` read as a little-endian uint64."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class TextBuffer:
    """Contiguous buffer of UTF-8 texts, each followed by a space."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> TextBuffer:
        """Build a buffer from a column, treating nulls as empty. ``lower`` lower-cases ASCII letters only."""
        column = column.fill_null("")
        texts = (
            (pc.ascii_lower(column) if lower else column)
            .cast(pa.large_binary())
            .to_pylist()
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        # Pad the buffer so that an 8-byte read from any text position stays in bounds.
        return cls(
            np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8),
            offsets[:-1],
            offsets[1:] - 1,
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        blocks = sliding_uint64_view(self.data)
        hashes = combine(
            lengths.astype(np.uint64),
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        long_idx = pending[lengths[pending] > _LONG_SPAN_THRESHOLD]
        pending = pending[lengths[pending] <= _LONG_SPAN_THRESHOLD]
        for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = combine(
                hashes[pending],
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            )
            pending = pending[remaining > 8]
        buffer = memoryview(self.data)
        spans = zip(starts[long_idx].tolist(), lengths[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(buffer[start : start + n]) for start, n in spans),
            np.uint64,
        )
        return hashes


@dataclass(frozen=True)
class WordIndex:
    """Word boundaries for a batch of texts, split on ASCII whitespace (space, and tab through carriage return).

    Word indices span the whole batch: text ``i`` contains the words in ``[offsets[i], offsets[i + 1])``.
    """

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> WordIndex:
        texts = TextBuffer.of(column, lower)
        in_word = (texts.data != 32) & (texts.data - 9 > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            texts,
            starts,
            ends,
            np.append(np.searchsorted(starts, texts.starts), len(starts)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends - self.starts)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.texts.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def rolling_hashes(hashes: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Compute a rolling hash over ``length`` hashes spaced ``step`` apart. Each pass doubles the span covered."""
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        shifted = hashes[shift * step :]
        hashes = hashes[: len(shifted)] * GOLDEN_GAMMA
        hashes ^= hashes >> 29
        hashes += shifted
        covered += shift
    return hashes


@dataclass(frozen=True)
class MinimizerSegments:
    """Runs of consecutive windows that share an anchor: the position of their minimizer (lowest-hash n-gram).

    The minimizer depends only on a window's content, so identical windows have the same minimizer at the same offset.
    Comparing segments by anchor therefore finds every duplicate window using only a small fraction of the positions.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(
        cls,
        ngram_hashes: np.ndarray,
        ngram_size: int,
        window: int,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> MinimizerSegments:
        """Segment the texts ``[starts[i], ends[i])``, given the hash of the ``ngram_size`` symbols at each position."""
        minimizers = (ngram_hashes * GOLDEN_GAMMA) & np.uint64(0xFFFFFFFF00000000)
        minimizers |= np.arange(len(ngram_hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = window - ngram_size + 1
        while covered < ngrams_per_window:
            shift = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered += shift
        stops = np.maximum(ends - window + 1, starts)
        boundaries = np.unique(
            np.concatenate([find_equal_runs(minimizers)[0], starts, stops])
        )
        text_idx = np.searchsorted(starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[text_idx]
        start = boundaries[:-1][in_bounds]
        return cls(
            text_idx[in_bounds],
            start,
            np.diff(boundaries)[in_bounds],
            (minimizers[start] & 0xFFFFFFFF).astype(np.int64),
        )
