"""String parsing and conversion expressions. Conversions return null for input that is invalid for the target type."""

from __future__ import annotations

from collections.abc import Callable

from sluiceway.functions.sql import floor_div, sql_lambda, let, literal

# String representations of booleans, compared in lowercase.
FALSE_STRINGS = ("false", "f", "no", "n", "0")
TRUE_STRINGS = ("true", "t", "yes", "y", "1")

# Bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_ISO_TIMESTAMP = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_SLASHED_TIMESTAMP = r"\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?"
_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_HEX = r"(?:[0-9A-Fa-f]{2})*+"

# Date patterns in priority order, each with a replacement that normalizes it to year-month-day.
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d?)-(\d\d?)", "$1-$2-$3"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"),
    (r"(\d\d?)-(\d\d?)-(\d{4})", "$3-$2-$1"),
    (r"(\d{4})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
)

# Matches camelCase word boundaries, where snake_case inserts an underscore.
_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])"

# Matches a JSON string (with its trailing colon if it is a key), or the characters up to the next string.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|"'


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return f"({text} RLIKE {_anchored_pattern(pattern)})"


def extract_group(text: str, pattern: str) -> str:
    """Return the first capture group if the entire string matches, otherwise an empty string."""
    return f"regexp_extract({text}, {_anchored_pattern(pattern)}, 1)"


def to_integer(text: str) -> str:
    """Parse a numeric string as a 64-bit integer, truncating toward zero."""
    digits = extract_group(text, rf" *([+-]?\d+(?=\.\d* *\z)|{_NUMBER}(?= *\z)).*")
    return f"try_cast(try_cast({digits} AS decimal(38, 19)) AS bigint)"


def to_whole_number(text: str) -> str:
    """Parse a string as a 64-bit integer, rejecting fractions and exponents."""
    digits = extract_group(text, r" *([+-]?\d+) *")
    return f"try_cast({digits} AS bigint)"


def to_double(text: str) -> str:
    """Parse a numeric string as a finite double."""
    number = f"try_cast({extract_group(text, f' *({_NUMBER}) *')} AS double)"
    return f"get(array_except(array({number}), array(double('Infinity'), double('-Infinity'))), 0)"


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a numeric string as a decimal, rounding its exact value half away from zero."""
    return f"try_cast({extract_group(text, f' *({_NUMBER}) *')} AS decimal({precision}, {scale}))"


def to_plain_number(text: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``, accepting only digits with an optional minus sign and fractional part."""
    is_plain_number = matches(text, r"-?\d+(?:\.\d+)?")
    return f"CASE WHEN {is_plain_number} THEN try_cast({text} AS {sql_type}) END"


def is_full_timestamp(text: str) -> str:
    """Check for an ISO 8601 timestamp that includes seconds, the common format that can be cast directly."""
    return matches(
        text, r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
    )


def to_timestamp(text: str) -> str:
    """Parse an ISO 8601 or ``Y/m/d H:M:S`` string as a timestamp, assuming UTC if it has no time zone."""
    validated = extract_group(text, f"(?!0000)({_ISO_TIMESTAMP}|{_SLASHED_TIMESTAMP})")
    # Spark only parses a time zone when seconds are present.
    missing_seconds_pattern = literal(r"\A.{13}:\d\d(?=[Z+-])")
    return f"try_cast(regexp_replace(replace({validated}, '/', '-'), {missing_seconds_pattern}, '$0:00') AS timestamp)"


def to_date(text: str) -> str:
    """Parse a date in a supported format, or take the date part of an ISO timestamp, ignoring its time zone."""

    def parse_date(value: str) -> str:
        when_clauses = " ".join(
            f"WHEN {matches(value, pattern)} THEN regexp_replace({value}, {_anchored_pattern(pattern)}, '{replacement}')"
            for pattern, replacement in _DATE_FORMATS
        )
        is_timestamp = (
            f"{matches(value, _ISO_TIMESTAMP)} AND {to_timestamp(value)} IS NOT NULL"
        )
        normalized = (
            f"CASE {when_clauses} WHEN {is_timestamp} THEN left({value}, 10) END"
        )
        return f"try_cast({extract_group(normalized, '(?!0000)(.*)')} AS date)"

    return let(text, parse_date)


def to_binary(text: str) -> str:
    """Decode a string as padded base64, falling back to hex and then to its UTF-8 bytes."""
    return let(
        text,
        lambda value: f"CASE WHEN {matches(value, _BASE64)} THEN unbase64({value})"
        f" WHEN {matches(value, _HEX)} THEN unhex({value}) ELSE CAST({value} AS binary) END",
    )


def from_utf8(content: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({content} AS string))"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    whitespace_pattern = literal(r"(?U)\A\s+|(?<!\s)\s++\z")
    return f"regexp_replace({text}, {whitespace_pattern}, '')"


def path_segment(path: str, index: int) -> str:
    """Return the segment of a slash-separated path at zero-based ``index``, or null if out of range."""
    return f"get(split({path}, '/'), {index})"


def epoch_millis_to_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = (
        f"{floor_div(millis, 1000)} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
    )
    return f"CASE WHEN {in_range} THEN timestamp_millis({millis}) END"


def epoch_millis_to_iso(millis: str) -> str:
    """Format epoch milliseconds as an ISO 8601 UTC string, rounded down to whole seconds."""
    iso_format = literal("yyyy-MM-dd'T'HH:mm:ss'Z'")
    return let(
        millis,
        lambda value: f"date_format({epoch_millis_to_timestamp(value)}, {iso_format})",
    )


def iso_to_epoch_seconds(text: str) -> str:
    """Convert a timestamp string to epoch seconds. Invalid input defaults to 0, the start of any export."""
    return f"coalesce(unix_seconds({to_timestamp(text)}), 0L)"


def odata_date_to_iso(text: str) -> str:
    """Convert OData ``/Date(ms)/`` to an ISO 8601 UTC string, ignoring any offset. Other strings are unchanged."""
    millis = extract_group(text, r"/Date\((-?\d+)(?:[+-]\d+)?\)/")
    iso_timestamp = epoch_millis_to_iso(f"try_cast({millis} AS bigint)")
    return f"coalesce(CASE WHEN startswith({text}, '/Date(') THEN {iso_timestamp} END, {text})"


def snake_case(name: str) -> str:
    """Convert a camelCase name to snake_case: ``BrandBaseURL`` becomes ``brand_base_url``."""
    return f"lower(regexp_replace({name}, {literal(_WORD_BOUNDARY)}, '_'))"


def rename_json_keys(document: str, rename: Callable[[str], str]) -> str:
    """Rename all keys in a JSON string, including nested keys.

    Operating on the raw string preserves key order, so if renamed keys collide, the last one takes precedence
    when the result is parsed. Values are unchanged, and invalid JSON stays invalid.
    """

    def rewrite_token(token: str) -> str:
        key = f"try_variant_get(try_parse_json(left({token}, length({token}) - 1)), '$', 'string')"
        renamed = f"concat(to_json(CAST({rename(key)} AS variant)), ':')"
        return f"""IF(startswith({token}, '"') AND endswith({token}, ':'), coalesce({renamed}, {token}), {token})"""

    tokens = f"regexp_extract_all({document}, {literal(_JSON_TOKEN)}, 0)"
    return f"array_join(transform({tokens}, {sql_lambda(rewrite_token)}), '')"


def _anchored_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")
