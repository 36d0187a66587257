"""Safe building blocks for Spark SQL expressions."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta, timezone

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_variable_counter = itertools.count()


def quote(name: str) -> str:
    """Quote a column name as a single identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_path(path: str) -> str:
    """Quote each part of a dotted path to a column or nested field."""
    return ".".join(quote(part) for part in path.split("."))


def literal(value: str | int | float | bool | date | datetime | None) -> str:
    """Convert a Python value to a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST('{value}' AS double)"
    if isinstance(value, datetime):
        return f"timestamp_micros({micros(value)}L)"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the epoch."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=timezone.utc)) - _EPOCH
    return value // timedelta(microseconds=1)


def is_in(value: str, choices: Iterable) -> str:
    """Check whether ``value`` equals one of the Python values in ``choices``."""
    literals = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({literals}))" if literals else "false"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Alias each expression with its column name for use in ``selectExpr``."""
    return [f"{value} AS {quote(name)}" for name, value in columns.items()]


def sql_lambda(body: Callable[..., str], arity: int = 1) -> str:
    """Build a SQL lambda with unique variable names to avoid shadowing columns or outer lambda variables."""
    names = [f"_x{next(_variable_counter)}" for _ in range(arity)]
    params = names[0] if arity == 1 else f"({', '.join(names)})"
    return f"{params} -> {body(*names)}"


def transform(array: str, func: Callable[[str], str]) -> str:
    """Apply ``func`` to each element of an array."""
    return f"transform({array}, {sql_lambda(func)})"


def filter_array(array: str, predicate: Callable[[str], str]) -> str:
    """Return the array elements that match ``predicate``."""
    return f"filter({array}, {sql_lambda(predicate)})"


def let(value: str, body: Callable[[str], str]) -> str:
    """Evaluate ``value`` once, however often ``body`` refers to it."""
    return transform(f"array({value})", body) + "[0]"


def first_non_empty(*exprs: str) -> str:
    """Return the first string that is neither null nor empty."""
    return "coalesce(" + ", ".join(f"nullif({expr}, '')" for expr in exprs) + ")"


def is_finite(number: str) -> str:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < CAST('Infinity' AS double))"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide using exact integer arithmetic, rounding down."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def ceil_div(dividend: str, divisor: int) -> str:
    """Divide using exact integer arithmetic, rounding up."""
    return floor_div(f"({dividend}) + {divisor - 1}L", divisor)


def flatten_trees(
    roots: str, get_children: Callable[[str], str], max_depth: str
) -> str:
    """Flatten the trees in the array ``roots`` into a single array of nodes in breadth-first order.

    ``get_children`` maps a node to an array of nodes of the same type. Traversal runs within each row, so
    a nested document of any depth is flattened in one pass without a shuffle.
    """

    def expand_level(state: str, _depth: str) -> str:
        children = transform(
            f"{state}.level", lambda node: f"coalesce({get_children(node)}, array())"
        )
        next_state = struct(
            {
                "level": f"flatten({children})",
                "seen": f"concat({state}.seen, {state}.level)",
            }
        )
        return f"IF(size({state}.level) > 0, {next_state}, {state})"

    def traverse(root_nodes: str) -> str:
        initial_state = struct(
            {"level": root_nodes, "seen": f"slice({root_nodes}, 1, 0)"}
        )
        return f"aggregate(sequence(0, {max_depth}), {initial_state}, {sql_lambda(expand_level, 2)}).seen"

    return let(roots, traverse)
