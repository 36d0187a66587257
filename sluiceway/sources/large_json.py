"""Executor-side parsing of JSON documents too large or too deeply nested for Spark to parse as one value."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from json.scanner import py_make_scanner
from typing import Any, TextIO

_READ_CHARACTERS = 1 << 20
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_NUMBER_TAIL = re.compile(r"[0-9.eE+-]*")


def parse_deep(document: str) -> Any:
    """Parse JSON of any depth. The pure-Python scanner keeps its frames on the heap, unlike the default one."""
    decoder = _make_decoder()
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(
        original_limit + 2 * (document.count("{") + document.count("["))
    )
    try:
        return decoder.decode(document)
    finally:
        sys.setrecursionlimit(original_limit)


def iter_array_elements(stream: TextIO, key: str) -> Iterator[str | None]:
    """Yield the raw JSON of each element of the array under the top-level ``key``, decoding one at a time.

    Yields None at each occurrence of the key, before its elements. Raises ``ValueError`` on reaching invalid JSON.
    """
    reader = _JsonStreamReader(stream)
    if reader.next_is("{"):
        for _ in reader.entries("}"):
            field_name, _ = reader.value()
            if not (isinstance(field_name, str) and reader.next_is(":")):
                raise ValueError("expected a key and a colon")
            if field_name == key:
                yield None
            if not reader.next_is("["):
                reader.value()
                continue
            for _ in reader.entries("]"):
                _, raw_json = reader.value()
                if field_name == key:
                    yield raw_json
    else:
        reader.value()
    if not reader.next_is(""):
        raise ValueError("text follows the document")


def _make_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(parse_constant=reject_constant)


class _JsonStreamReader:
    """Buffered reader that decodes a stream one value at a time with the standard JSON decoder."""

    def __init__(self, stream: TextIO):
        self._stream = stream
        self._decode = _make_decoder().raw_decode
        self._text, self._at = "", 0

    def next_is(self, char: str) -> bool:
        """Skip whitespace, then consume ``char`` and return True if it is next. An empty string matches EOF."""
        self._skip_space()
        found = self._text[self._at : self._at + 1] == char
        self._at += len(char) * found
        return found

    def entries(self, closing_char: str) -> Iterator[None]:
        """Yield before each entry of the array or object just opened, so the caller can consume the entry."""
        has_more = not self.next_is(closing_char)
        while has_more:
            yield
            has_more = self.next_is(",")
            if not (has_more or self.next_is(closing_char)):
                raise ValueError(f"expected a comma or {closing_char}")

    def value(self) -> tuple[Any, str]:
        """Decode the next value and return it with its raw JSON text."""
        self._skip_space()
        while True:
            try:
                value, end = self._decode(self._text, self._at)
            except json.JSONDecodeError:
                if not self._read_more():
                    raise
                continue
            # A number at the end of the buffer may continue in the next chunk.
            if not (_NUMBER_TAIL.fullmatch(self._text, end) and self._read_more()):
                raw_json, self._at = self._text[self._at : end], end
                return value, raw_json

    def _skip_space(self) -> None:
        self._at = _WHITESPACE.match(self._text, self._at).end()
        while self._at == len(self._text) and self._read_more():
            self._at = _WHITESPACE.match(self._text).end()

    def _read_more(self) -> bool:
        chunk = self._stream.read(max(_READ_CHARACTERS, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
