"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from numbers import Integral

_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_of(exprs: Iterable[str], element_type: str | None = None) -> str:
    """Build an array from expressions, optionally casting its elements to `element_type`."""
    array = f"array({', '.join(exprs)})"
    return f"CAST({array} AS ARRAY<{element_type}>)" if element_type else array


def number_array(values: Iterable[float], element_type: str = "DOUBLE") -> str:
    """Build a constant array that stays a single query plan node regardless of its length."""
    text = ",".join(str(value) for value in values)
    if not text:
        return array_of([], element_type)
    return f"CAST(split('{text}', ',') AS ARRAY<{element_type}>)"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate over constants, or FALSE if `choices` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "FALSE"
