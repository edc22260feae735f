"""Numeric parsing for dirty columns. Missing and invalid values are normalized to null."""

from __future__ import annotations

import math
import re

from clickframe.functions.sql import literal

WHITE_SPACE = " \t\n\v\f\r"
FLOAT_MAX = 3.4028234663852886e38

# ASCII digits with optional sign, fraction, exponent and surrounding whitespace.
DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
INTEGER_PATTERN = r"\s*([+-]?)0*([0-9]{1,19})\s*"

# 1 for a click, otherwise 0 (including null and unparseable labels).
LABEL = "CAST(try_cast(clicked AS DOUBLE) <=> 1 AS TINYINT)"

_DECIMAL = re.compile(DECIMAL_PATTERN, re.ASCII)
_INTEGER = re.compile(INTEGER_PATTERN, re.ASCII)


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches the entire string."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def finite(number: str) -> str:
    """Cast to double, replacing NaN and infinities with null."""
    value = f"CAST({number} AS DOUBLE)"
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def decimal_number(text: str) -> str:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts 'nan', '12d' and hexadecimal floats.
    """
    return f"IF({matches(text, DECIMAL_PATTERN)}, {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"


def to_finite_double(value: str, type_name: str) -> str:
    """Convert a value of the given Spark type to a finite double, or null if it is invalid."""
    return decimal_number(value) if type_name == "string" else finite(value)


def clip(number: str, lower: float | None, upper: float | None) -> str:
    """Clip to `lower`, then to `upper`, preserving nulls. A bound of None is ignored."""
    result = number
    if lower is not None:
        result = f"greatest({result}, {literal(lower)})"
    if upper is not None:
        result = f"least({result}, {literal(upper)})"
    return f"IF({number} IS NULL, NULL, {result})"


def to_bounded_float(
    number: str, fill_value: float = 0.0, limit: float = FLOAT_MAX
) -> str:
    """Replace null, NaN and infinities with `fill_value`, clip to [-limit, limit] and cast to float32."""
    filled = f"coalesce({finite(number)}, {literal(fill_value)})"
    return (
        f"CAST(least(greatest({filled}, {literal(-limit)}), {literal(limit)}) AS FLOAT)"
    )


def parse_decimal(text: str | None) -> float | None:
    """Parse a Python string using the same rules as `decimal_number`."""
    if text is None or not _DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def parse_integer(text: str) -> int | None:
    """Parse a Python string as a 64-bit integer, returning None if it is invalid or out of range."""
    if len(text) < 19 and text.isascii() and text.isdigit():
        return int(text)
    match = _INTEGER.fullmatch(text)
    if not match:
        return None
    value = int(match[1] + match[2])
    return value if -(2**63) <= value < 2**63 else None
