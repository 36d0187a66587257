"""Path access and lenient type coercion for parsed JSON.

Documents are parsed once into Spark's ``VARIANT`` type, which distinguishes missing keys from nulls and
numbers from numeric strings. JSON nulls, missing keys and values that cannot be converted all read as
null; :mod:`sluiceway.operators.conform` distinguishes them where needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from sluiceway.functions import text
from sluiceway.functions.sql import (
    filter_array,
    sql_lambda,
    let,
    literal,
    is_in,
    struct,
    transform,
    flatten_trees,
)

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_NESTING = 1000
# Documents below this size fit within both the parser's string length limit and the variant size limit.
_MAX_SAFE_BYTES = 16 * 2**20

_PLAIN_KEY = re.compile(r"[\w$@. -]+")


def parse(document: str) -> str:
    """Parse a JSON string into a variant, returning null unless it contains exactly one valid value.

    Spark's parser stops after the first value. Wrapping the input as the first item of a two-element
    array forces it to read to the end.
    """
    wrapped = Json(f"try_parse_json(concat('[', {document}, ',0]'))")
    return let(
        wrapped.elements(),
        lambda elements: f"CASE WHEN size({elements}) = 2 THEN {elements}[0] END",
    )


def exceeds_parser_limits(document: str) -> str:
    """Check whether input rejected by :func:`parse` has balanced brackets but exceeds Spark's depth or size limits."""
    brackets = f"""regexp_replace({document}, {literal(r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++')}, '')"""

    def update_depth(acc: str, bracket: str) -> str:
        depth = f"{acc}.depth + IF({bracket} IN ('[', '{{'), 1, -1)"
        return struct({"depth": depth, "deepest": f"greatest({acc}.deepest, {depth})"})

    def check_limits(acc: str) -> str:
        return f"{acc}.depth = 0 AND ({acc}.deepest >= {_MAX_NESTING} OR octet_length({document}) > {_MAX_SAFE_BYTES})"

    initial_state = struct({"depth": "0", "deepest": "0"})
    return f"aggregate(split({brackets}, ''), {initial_state}, {sql_lambda(update_depth, 2)}, {sql_lambda(check_limits)})"


@dataclass(frozen=True)
class Json:
    """A JSON path into a variant expression. Methods that read a value return Spark SQL strings."""

    root: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> Json:
        """Access a value by case-sensitive object key or by array index."""
        if isinstance(key, int):
            return Json(self.root, f"{self.path}[{key}]")
        if _PLAIN_KEY.fullmatch(key):
            return Json(self.root, f'{self.path}["{key}"]')
        return self.lookup(literal(key))

    def at(self, dotted_path: str) -> Json:
        """Access a nested value by dot-separated key path."""
        node = self
        for key in dotted_path.split("."):
            node = node[key]
        return node

    def lookup(self, key: str) -> Json:
        """Look up a value using a SQL expression as the key."""
        return Json(f"try_element_at({self.entries()}, {key})")

    def first(self, predicate: Callable[[Json], str] | None = None) -> Json:
        """Return the first array element, or the first that matches ``predicate`` if given."""
        candidates = self.as_list()
        if predicate:
            candidates = filter_array(
                candidates, lambda element: predicate(Json(element))
            )
        return Json(f"get({candidates}, 0)")

    def or_else(self, fallback: Json) -> Json:
        """Return this value if its key exists, even with a JSON null, otherwise ``fallback``."""
        return Json(f"coalesce({self.variant()}, {fallback.variant()})")

    def is_written(self) -> str:
        """Check whether the key exists, even if its value is JSON null."""
        return f"({self.variant()} IS NOT NULL)"

    def is_set(self) -> str:
        """Check whether the value is present and non-null."""
        if self.path == "$":
            return f"({self.root} IS NOT NULL AND NOT is_variant_null({self.root}))"
        return f"({self.is_object()} OR {self.text()} IS NOT NULL)"

    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    def key_count(self) -> str:
        """Count an object's keys without copying their values. Return null for non-objects."""
        return f"array_size(map_keys({self.cast('map<string, struct<>>')}))"

    def depth_bound(self) -> str:
        """Return an upper bound on the object nesting depth under this path."""
        brace_count = let(
            self.text(),
            lambda json: f"octet_length({json}) - octet_length(replace({json}, '{{', ''))",
        )
        return f"least(coalesce({brace_count}, 0), {_MAX_NESTING})"

    def cast(self, sql_type: str) -> str:
        """Cast the value using Spark's built-in rules, returning null on failure."""
        return (
            f"try_variant_get({self.root}, {literal(self.path)}, {literal(sql_type)})"
        )

    def variant(self) -> str:
        return self.root if self.path == "$" else self.cast("variant")

    def elements(self) -> str:
        """Return an array's elements as variants, or null for non-arrays."""
        return self.cast("array<variant>")

    def as_list(self) -> str:
        """Return an array's elements, wrapping any other non-null value in a single-element array."""
        return f"coalesce({self.elements()}, CASE WHEN {self.text()} IS NOT NULL THEN array({self.variant()}) END)"

    def texts(self) -> str:
        """Return the elements of :meth:`as_list` as strings."""
        singleton_array = (
            f"CASE WHEN {self.text()} IS NOT NULL THEN array({self.text()}) END"
        )
        return f"coalesce({self.cast('array<string>')}, {singleton_array})"

    def entries(self) -> str:
        """Return an object as a map of variants, or null for non-objects."""
        return self.cast("map<string, variant>")

    def each(self, func: Callable[[Json], str]) -> str:
        """Apply ``func`` to each element of :meth:`as_list`."""
        return transform(self.as_list(), lambda element: func(Json(element)))

    def descendants(self) -> str:
        """Recursively flatten an object's entries into an array of structs with a dotted ``path`` and a ``value``.

        Arrays are not traversed.
        """

        def get_children(value: Json, prefix: str) -> str:
            to_node = sql_lambda(
                lambda entry: struct(
                    {"path": f"{prefix} || {entry}.key", "value": f"{entry}.value"}
                )
            )
            nodes = f"coalesce(transform(map_entries({value.entries()}), {to_node}), array())"
            return f"CAST({nodes} AS array<struct<path string, value variant>>)"

        return flatten_trees(
            get_children(self, "''"),
            lambda node: get_children(Json(f"{node}.value"), f"{node}.path || '.'"),
            self.depth_bound(),
        )

    def string(self) -> str:
        """Return the value if it is a JSON string, otherwise null."""
        return f"CAST({self.cast('binary')} AS string)"

    def text(self) -> str:
        """Return strings unchanged and other values as compact JSON with sorted keys and no trailing zeros."""
        return self.cast("string")

    def json(self) -> str:
        """Serialize the value as JSON, including quoting strings."""
        return f"nullif(to_json({self.variant()}), 'null')"

    def integer(self) -> str:
        """Convert a number or numeric string to an integer, truncating toward zero."""
        return text.to_integer(self.text())

    def double(self) -> str:
        """Convert a number or numeric string to a double."""
        return text.to_double(self.text())

    def decimal(self, precision: int, scale: int) -> str:
        """Convert a number or numeric string to a decimal, rounding half away from zero."""
        return text.to_decimal(self.text(), precision, scale)

    def boolean(self) -> str:
        """Convert to a boolean. Numbers are true unless 0; strings are true unless empty or in ``FALSE_STRINGS``."""
        is_false = is_in(f"lower({self.string()})", ("", *text.FALSE_STRINGS))
        return f"coalesce(NOT {is_false}, {self.cast('boolean')})"

    def date(self) -> str:
        """Parse a date string. Numbers are never interpreted as dates."""
        return text.to_date(self.string())

    def timestamp(self) -> str:
        """Convert a timestamp string or a JSON number of epoch seconds to a timestamp."""
        seconds = self.cast("double")
        in_range = f"{seconds} >= {text.MIN_EPOCH_SECONDS} AND {seconds} <= {text.MAX_EPOCH_SECONDS}"
        return (
            f"CASE WHEN coalesce({text.is_full_timestamp(self.string())}, {in_range}) THEN {self.cast('timestamp')}"
            f" ELSE {text.to_timestamp(self.string())} END"
        )

    def binary(self) -> str:
        """Convert an encoded string or an array of integers from 0 to 255 to binary."""

        def to_hex_byte(element: str) -> str:
            number = Json(element).cast("bigint")
            is_byte = f"schema_of_variant({element}) = 'BIGINT' AND {number} >= 0 AND {number} <= 255"
            return f"IF({is_byte}, lpad(hex({number}), 2, '0'), '??')"

        array_bytes = f"try_to_binary(array_join(transform({self.elements()}, {sql_lambda(to_hex_byte)}), ''), 'hex')"
        return f"coalesce({text.to_binary(self.string())}, {array_bytes})"

    def free_form(self) -> str:
        """Return any JSON value as a variant, parsing strings as embedded JSON."""
        return (
            f"CASE WHEN {self.string()} IS NOT NULL THEN {parse(self.string())}"
            f" WHEN {self.is_set()} THEN {self.variant()} END"
        )
