"""Pure-Python reference implementations of the type conversions. Converters return None for invalid input."""

import base64
import json
import math
import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
INVALID = object()


def _reject_constant(constant):
    raise ValueError(constant)


def loads(document):
    try:
        return json.loads(document, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return INVALID


def at(value, path):
    """Return the value at a dotted path, treating one- or two-digit segments as list indexes."""
    for segment in path.split("."):
        if segment.isdigit() and len(segment) < 3:
            elements = listed(value) or []
            value = elements[int(segment)] if int(segment) < len(elements) else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def listed(value):
    return value if value is None or isinstance(value, list) else [value]


def each(value, path, convert):
    """Apply ``convert`` to each list element, or to its field at ``path`` if one is given."""
    return (
        None
        if value is None
        else [
            convert(at(element, path) if path else element) for element in listed(value)
        ]
    )


def text(value):
    return value if value is None or isinstance(value, str) else as_json(value)


def as_json(value):
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def _number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", str(value)
    )
    return Decimal(str(value).strip()) if match else None


def integer(value):
    number = _number(value)
    return int(number) if number is not None and -(2**63) - 1 < number < 2**63 else None


def double(value):
    number = _number(value)
    return (
        float(number) if number is not None and math.isfinite(float(number)) else None
    )


def money(value):
    try:
        rounded = _number(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (AttributeError, InvalidOperation):
        return None
    return rounded if abs(rounded) < 10**16 else None


def boolean(value):
    if isinstance(value, str):
        return value.lower() not in ("", "false", "f", "no", "n", "0")
    return bool(value) if isinstance(value, (bool, int, float)) else None


def _parse_iso(value):
    try:
        return (
            datetime.fromisoformat(value)
            if re.match(r"\d{4}-\d\d-\d\d($|[T ]\d\d:)", value)
            else None
        )
    except ValueError:
        return None


def _parse_with_formats(value, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(value, fmt)
        except ValueError:
            continue
    return None


def timestamp(value):
    if isinstance(value, str):
        parsed = _parse_iso(value) or _parse_with_formats(value, "%Y/%m/%d %H:%M:%S")
        return parsed and (
            parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
        ).astimezone(timezone.utc)
    try:
        return EPOCH + timedelta(microseconds=int(_number(value) * 10**6))
    except (TypeError, OverflowError):
        return None


def day(value):
    if not isinstance(value, str):
        return None
    parsed = _parse_with_formats(
        value, "%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d"
    ) or _parse_iso(value)
    return parsed and parsed.date()


def date_or_none(*parts):
    try:
        return date(*parts)
    except (TypeError, ValueError):
        return None


def binary(value):
    if isinstance(value, list):
        return (
            bytes(value)
            if all(type(byte) is int and 0 <= byte <= 255 for byte in value)
            else None
        )
    if not isinstance(value, str):
        return None
    try:
        return base64.b64decode(value, validate=True)
    except ValueError:
        return (
            bytes.fromhex(value)
            if re.fullmatch(r"([0-9a-fA-F]{2})*", value)
            else value.encode()
        )


def to_snake_case(name):
    chars = []
    for index, char in enumerate(name):
        before = name[index - 1 : index]
        after = name[index + 1 : index + 2]
        if (
            index
            and "A" <= char <= "Z"
            and ("a" <= before <= "z" or "0" <= before <= "9" or "a" <= after <= "z")
        ):
            chars.append("_")
        chars.append(char)
    return "".join(chars).lower()


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def first_non_empty(*values):
    return next((text(value) for value in values if text(value)), None)


def piece(path, index):
    segments = [] if path is None else path.split("/")
    return segments[index] if index < len(segments) else None


def pick(record, convert, *names, **paths):
    """Extract and convert fields into a dict keyed by column name.

    Fields in ``names`` keep their source name; ``paths`` maps column names to source field paths.
    """
    return {
        column: convert(at(record, path))
        for column, path in ({name: name for name in names} | paths).items()
    }
