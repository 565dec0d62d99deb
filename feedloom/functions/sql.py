"""Building blocks for SQL expressions."""

import re
from collections.abc import Iterable
from dataclasses import is_dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` that do not accept them."""
    return [F.expr(expression) for expression in expressions]


def literal(text: str) -> str:
    """Quote a SQL string literal. ``$`` is also escaped because Spark substitutes ``${...}`` variables in SQL."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals, e.g. for an ``IN`` list."""
    return ", ".join(map(literal, texts))


def string_array(texts: Iterable[str]) -> str:
    return f"CAST(array({literals(texts)}) AS ARRAY<STRING>)"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def dataclass_to_struct(settings: Any, **overrides: str) -> str:
    """Convert a dataclass of booleans, strings, string collections and nested dataclasses to a struct.

    ``overrides`` replaces individual fields with SQL expressions.
    """

    def to_literal(value: Any) -> str:
        if is_dataclass(value):
            return dataclass_to_struct(value)
        if isinstance(value, bool):
            return str(value)
        return literal(value) if isinstance(value, str) else string_array(value)

    return struct(
        **{name: to_literal(value) for name, value in vars(settings).items()}
        | overrides
    )


def lookup(value: str, mapping: dict[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that looks up the string ``value`` in ``mapping``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {default} END"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap a select expression so that Catalyst does not inline it into downstream filters."""
    return f"explode(array({value}))"


def or_no_items(items: str) -> str:
    return f"coalesce({items}, array())"


def find_first(items: str, predicate: str) -> str:
    """Return the first element matching the SQL lambda ``predicate``, or null."""
    return f"try_element_at(filter({items}, {predicate}), 1)"


def find_last(items: str, predicate: str) -> str:
    """Return the last element matching the SQL lambda ``predicate``, or null."""
    return f"try_element_at(filter({items}, {predicate}), -1)"


def last_wins_map(entries: str) -> str:
    """Build a map from an array of (key, value). A duplicate key keeps its first position and last value."""
    deduplicated = "transform(array_distinct(pairs.key), k -> element_at(filter(pairs, p -> p.key = k), -1))"
    return f"map_from_entries({let('pairs', entries, deduplicated)})"


def collect_sorted(
    value: str, order_by: Iterable[str], *, where: str = "true", reverse: bool = False
) -> str:
    """Aggregate ``value`` from the rows matching ``where`` into an array sorted by the ``order_by`` columns."""
    entry = f"struct({', '.join(order_by)}, {value} AS item)"
    return f"sort_array(collect_list(IF({where}, {entry}, NULL)), {not reverse}).item"
