"""Batch tokenization of texts using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sluiceway.llm.arrays import binary_array, lengths_to_offsets
from sluiceway.llm.text import TextBuffer

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_LENGTH = 40
_WORDS_PER_CALL = 250
# One space or newline followed by non-whitespace: printable ASCII or two-byte characters from U+00C0 up.
_SPACED_WORD = re.compile(rb"[ \n][!-~\x80-\xbf\xc3-\xdf]+")

# Byte-level pre-tokenization never merges an ASCII character with a following one of a lower class.
_UNKNOWN, _SPACE, _PUNCTUATION, _ALPHANUMERIC = range(4)


def _classify_byte(byte: int) -> int:
    if byte in b" \t\r\n":
        return _SPACE
    if not 32 < byte < 127:
        return _UNKNOWN
    return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer that is broadcast to the executors once. Each Python worker reuses one encoder across tasks."""

    def __init__(self, spark: SparkSession, path: str, eos_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end_id = eos_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with the EOS id appended to each text, and the token count per text."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, counts = state["encoder"].encode(texts)
        return np.insert(ids, np.cumsum(counts), self._end_id), counts + 1


class Encoder:
    """An encoder that caches repeated words and exactly matches ``Tokenizer.encode`` without special tokens.

    A byte-level tokenizer encodes each pre-tokenized piece independently. Texts are therefore split at guaranteed
    pre-tokenizer boundaries, and only pieces missing from a bounded cache are passed to the library. Texts are encoded
    without splitting if they contain an added token or the tokenizer is of another type.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        added_tokens = config.get("added_tokens", [])
        self._added = [token["content"] for token in added_tokens]
        self._divisible = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                map(
                    model.get,
                    ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
                )
            )
            and all(
                re.fullmatch("[!-~]+", token["content"])
                and not (token["lstrip"] or token["rstrip"])
                for token in added_tokens
            )
        )
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count per text. A null text has no tokens."""
        texts = TextBuffer.of(column)
        boundaries = self._cuts(texts, column)
        pieces = binary_array(texts.data, boundaries)
        is_separator = np.zeros(len(pieces), bool)
        is_separator[np.searchsorted(boundaries, texts.ends)] = True
        pieces = pieces.dictionary_encode()
        indices = pa.array(pieces.indices.to_numpy(), mask=is_separator)
        encoded = self._encoded(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(indices)
        _, offsets, content = encoded.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1) // ID_TYPE.itemsize
        counts = (
            offsets[np.searchsorted(boundaries, texts.ends)]
            - offsets[np.searchsorted(boundaries, texts.starts)]
        )
        return np.frombuffer(content, ID_TYPE, offsets[-1]), counts

    def _cuts(self, texts: TextBuffer, column: pa.Array) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data), bool)
        if self._divisible:
            content = texts.data.tobytes()
            byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
            is_boundary[1:] = (byte_classes[1:] < byte_classes[:-1]) & (
                byte_classes[1:] != _UNKNOWN
            )
            # UTF-8 lead bytes 0xC3 to 0xDF never start whitespace, and 0xC3 starts a letter except for two symbols.
            data = texts.data
            is_two_byte_lead = texts.data - 0xC3 <= 0xDF - 0xC3
            is_boundary[:-1] |= (data[:-1] == 32) & (
                (byte_classes[1:] > _SPACE) | is_two_byte_lead[1:]
            )
            is_letter = (data[:-2] == 0xC3) & (data[1:-1] | 0x20 != 0xB7)
            is_boundary[2:] |= is_letter & (
                (byte_classes[2:] == _SPACE) | (byte_classes[2:] == _PUNCTUATION)
            )
            for token in (token for token in self._added if token.encode() in content):
                for row in pc.indices_nonzero(
                    pc.match_substring(column, token)
                ).to_pylist():
                    is_boundary[texts.starts[row] : texts.ends[row]] = False
        is_boundary[0] = is_boundary[texts.ends] = is_boundary[texts.ends + 1] = True
        return np.flatnonzero(is_boundary)

    def _encoded(self, pieces: list[bytes]) -> pa.Array:
        """Return the token ids of each distinct piece as bytes."""
        encoded = list(map(self._cache.get, pieces))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        if (
            len(self._cache) >= _MAX_CACHED_PIECES
            and len(misses) > 0.75 * len(pieces) > 20 * _WORDS_PER_CALL
        ):
            # A high miss rate on a full cache means the word distribution has shifted, e.g. to another language.
            self._cache.clear()
        word_indices = [
            i for i in misses if self._divisible and _SPACED_WORD.fullmatch(pieces[i])
        ]
        for start in range(0, len(word_indices), _WORDS_PER_CALL):
            batch_indices = word_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._encode_words([pieces[i] for i in batch_indices])
            ):
                encoded[i] = ids
        for i in misses:
            if encoded[i] is None:
                encoded[i] = self._encode_whole(pieces[i]).tobytes()
        free_slots = max(_MAX_CACHED_PIECES - len(self._cache), 0)
        self._cache.update(
            (pieces[i], encoded[i])
            for i in misses[:free_slots]
            if len(pieces[i]) <= _MAX_CACHED_LENGTH
        )
        return pa.array(encoded, pa.large_binary())

    def _encode_whole(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode whitespace-prefixed words as one text, then split the token ids at each word's byte offset."""
        ids = self._encode_whole(b"".join(words))
        offsets = lengths_to_offsets(self._token_bytes[ids])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        content = ids.tobytes()
        boundaries = (
            np.searchsorted(offsets, lengths_to_offsets(sizes)) * ID_TYPE.itemsize
        ).tolist()
        return [content[start:end] for start, end in zip(boundaries, boundaries[1:])]
